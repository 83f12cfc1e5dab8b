"""Plans that raise and rank alerts."""
