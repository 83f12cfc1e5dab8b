"""Plans over rule-based labels and stored form scores."""
