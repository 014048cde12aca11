"""Warehouse models and reports composed from the generic operators."""
