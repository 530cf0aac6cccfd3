"""Readers and writers for tables, files, SQL databases and paginated APIs."""
