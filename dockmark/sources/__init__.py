"""Readers and writers for all storage I/O."""
