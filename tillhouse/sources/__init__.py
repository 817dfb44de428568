"""Readers for databases, CSV, JSON Lines, workbooks and HTTP services."""
