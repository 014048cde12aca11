"""Idempotent, atomic writes of warehouse tables."""
