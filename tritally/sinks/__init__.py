"""Output sinks: atomically published tables and the file formats they use."""
