"""Reusable DataFrame operators: current-row snapshots, merges, change history, ranking, data-quality checks."""
