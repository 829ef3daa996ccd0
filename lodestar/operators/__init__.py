"""Reusable DataFrame operators: cohorts and spines, period trends, ranking, profiling, merges."""
