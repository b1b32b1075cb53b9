"""Relational, sequence and graph operators composed from built-in DataFrame operations."""
