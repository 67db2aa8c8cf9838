"""Column expressions for DBF header and value decoding, SQL generation and type handling."""
