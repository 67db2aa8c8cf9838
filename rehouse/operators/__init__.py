"""DataFrame transformations that are not tied to any particular table."""
