"""Weather analyses implemented as DataFrame transformations."""
