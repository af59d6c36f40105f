"""Data sources: stored tables, HTTP feeds and their response bodies, the catalog sheet and relational databases."""
