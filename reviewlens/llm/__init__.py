"""Operators that turn raw pages and documents into training data for language models.

Each module holds one operator as DataFrame -> DataFrame functions; ``jobs``
reads the tables of a location and applies them. Nothing outside this
subpackage imports it.
"""
