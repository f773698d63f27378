"""Reusable DataFrame operators: ranking with ties, row numbering, snapshots, statistics and series."""
