"""Reusable DataFrame operators: ranking, vector aggregation, gates."""
