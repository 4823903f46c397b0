"""Readers for tables, CSV files and JSON requests, and the store for job output."""
