"""Column expressions shared by the operators: splitting, parsing, hashing, text."""
