"""Column expressions shared by the operators: URL keys, number and time
parsing, JSON value access and HTML text extraction."""
