"""Extract structured rows from captured pages and landed files."""
