"""Readers for the project's tables and text layouts, and writers for job results."""
