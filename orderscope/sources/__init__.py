"""Readers and writers for the order tables and their raw text forms."""
