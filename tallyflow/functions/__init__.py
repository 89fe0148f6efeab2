"""Column expressions: text splitting and line cutting, typed parsing, keys, records, strLen and user functions."""
