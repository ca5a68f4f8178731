"""Table-level operators of a consolidation run."""
