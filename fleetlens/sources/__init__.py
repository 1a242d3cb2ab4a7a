"""Readers for the fleet tables, folders of files, delimited records and SQL databases."""
