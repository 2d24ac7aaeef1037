"""Sinks: the warehouse table, CSV export and report publishing."""
