"""Reusable DataFrame operators: checks, upserts, history, graphs, intervals."""
