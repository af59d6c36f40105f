"""Relational database storage: parallel reads, atomic writes and table name mapping."""
