"""Scans of the account tables and of exported CSV files."""
