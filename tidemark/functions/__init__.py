"""Column expressions for typed parsing, local time, futures codes, money and campaign names."""
