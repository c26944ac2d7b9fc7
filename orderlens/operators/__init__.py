"""Relational building blocks: cleaning, star schema, key checks, ranking, splits."""
