"""Readers for the stored tables, the raw text files and the event feed."""
