"""Read-only analyses of the crawl, the listings and the restaurants table."""
