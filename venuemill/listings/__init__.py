"""DataFrame transformations that take listings from ingestion to the restaurants table."""
