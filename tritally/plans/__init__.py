"""Load planning: expand the arguments of requested runs into months, work units and HTTP requests."""
