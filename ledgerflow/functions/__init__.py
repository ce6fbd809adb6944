"""Column expressions: typed parsing of delivered text, feed messages, times and repeatable draws."""
