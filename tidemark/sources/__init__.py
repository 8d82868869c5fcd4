"""Readers for landing tables, feed payloads, staged files and remote services."""
