"""Plans for weather analytics."""
