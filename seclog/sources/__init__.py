"""Readers of the input tables and readers/writers of the stored tables."""
