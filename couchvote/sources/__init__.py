"""Readers and writers for input tables, CSV files, raw CSV lines and persisted tables."""
