"""Plans over images and their scores."""
