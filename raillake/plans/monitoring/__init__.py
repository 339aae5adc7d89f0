"""API monitoring based on scraped metric samples and the access log."""
