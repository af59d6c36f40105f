"""Structured Streaming jobs that keep output tables up to date as files land."""
