"""Plans over domain events and logs."""
