"""Column-level building blocks: text forms, number parsing, months, replies."""
