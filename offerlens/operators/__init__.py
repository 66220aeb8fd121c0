"""DataFrame transformations that take tables and settings as arguments and are independent of storage paths."""
