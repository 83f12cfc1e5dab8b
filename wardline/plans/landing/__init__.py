"""Plans that process uploaded CSV files."""
