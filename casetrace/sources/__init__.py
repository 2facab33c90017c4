"""Readers and writers for case files and the model tables."""
