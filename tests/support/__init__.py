"""Test helpers: small tables and simple, unoptimized reference implementations of the jobs."""
