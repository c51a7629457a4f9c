"""Readers and writers for statement files, rule dictionaries, documents and the store."""
