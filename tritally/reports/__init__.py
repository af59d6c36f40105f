"""Read-only reports on programme results and on concordance between the three source systems."""
