"""Column expressions: calendar parts, text cleaning and tokens, numeric expansions."""
