"""Column expressions: number and date parsing, symbols, rounding, JSON values."""
