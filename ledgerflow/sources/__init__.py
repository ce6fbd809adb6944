"""Readers: header and headerless CSV as text with line positions, JSON, JDBC."""
