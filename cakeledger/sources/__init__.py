"""Sources: stored tables, landed response pages and the paginated shop API."""
