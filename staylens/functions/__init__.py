"""Column expressions: tokens, tags, address keys."""
