"""Table schemas, readers and line parsers."""
