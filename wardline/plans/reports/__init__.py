"""Plans that produce daily metrics."""
