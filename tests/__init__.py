"""Tests for the wardline library."""
