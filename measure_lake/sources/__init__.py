"""Readers: input tables, JSON export envelopes, stored text files and URLs."""
