"""Readers for the stored tables, the fetch logs and landed CSV files."""
