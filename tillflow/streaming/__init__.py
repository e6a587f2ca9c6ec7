"""Streaming versions of the retail load and reports."""
