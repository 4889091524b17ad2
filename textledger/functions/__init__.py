"""Column expressions: word normalisation and strict field parsing."""
