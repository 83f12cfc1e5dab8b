"""Plans that list, search and export patients."""
