"""Structured Streaming jobs that keep the loaded table and its reports current."""
