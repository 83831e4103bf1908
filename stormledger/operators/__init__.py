"""Generic DataFrame operators. They take columns and thresholds as arguments and contain no housing-aid logic."""
