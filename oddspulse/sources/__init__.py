"""Readers for input directories and writers for stored tables and intermediate results."""
