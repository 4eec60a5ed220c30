"""Readers and writers for input datasets, CSV exports, the persisted store and saved results."""
