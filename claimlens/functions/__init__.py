"""Column-level expressions. Every function takes and returns ``Column`` objects."""
