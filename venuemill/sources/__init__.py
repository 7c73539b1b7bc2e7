"""Table storage: locating, reading and publishing tables."""
