"""Column expressions for paths, model text and SQL text."""
