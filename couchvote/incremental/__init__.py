"""Incrementally maintained tables that write only the rows each batch changes."""
