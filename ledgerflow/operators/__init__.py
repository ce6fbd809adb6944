"""Reusable DataFrame operators: ordering in blocks, latest versions, change logs, graphs, checks, progress."""
