"""Models that score races using pre-race features."""
