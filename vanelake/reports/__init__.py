"""Report queries implemented as DataFrame transformations."""
