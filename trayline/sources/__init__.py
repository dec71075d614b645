"""Readers and writers of the cafeteria tables."""
