"""Schemas, readers and writers for the input and output tables."""
