"""Data profiling, quality checks and coverage bias analysis."""
