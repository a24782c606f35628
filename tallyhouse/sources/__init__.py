"""Readers and writers for the source, storage and export formats of filing data."""
