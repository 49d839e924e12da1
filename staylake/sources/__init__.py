"""Readers and writers: stored tables, CSV dialects, landed files, payloads."""
