"""Column expressions used by the operators; all but the name folding are built-in Spark functions."""
