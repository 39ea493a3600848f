"""Declared schemas, readers and writers for the analytics tables."""
