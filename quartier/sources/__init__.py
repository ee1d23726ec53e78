"""Readers and writers for input tables, CSV drop folders and exports, the result store and databases."""
