"""Plans that review saved models."""
