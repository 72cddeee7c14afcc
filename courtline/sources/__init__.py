"""Readers and writers for the landed tables."""
