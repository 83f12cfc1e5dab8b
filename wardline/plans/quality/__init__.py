"""Plans that validate, normalise and audit data."""
