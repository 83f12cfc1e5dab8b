"""Training, publishing, inference and review for the triage, disease and image models."""
