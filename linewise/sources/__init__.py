"""Readers and writers for plant tables."""
