"""Operators that turn raw text into training data for language models.

Each operator is a DataFrame transformation in its own module, and ``queries`` applies them to the tables
in a data directory. The rest of the library does not depend on this subpackage.
"""
