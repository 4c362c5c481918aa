"""Reusable DataFrame operators: latest readings, waves, graph walks, dedup."""
