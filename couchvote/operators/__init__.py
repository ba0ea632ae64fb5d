"""Reusable relational operators, implemented as DataFrame transformations."""
