"""Column expressions: date parsing, numeric conversion and row labels."""
