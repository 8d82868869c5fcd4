"""Sinks for warehouse tables, staging areas, CSV exports, databases and batch endpoints."""
