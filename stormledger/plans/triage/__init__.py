"""Pre-inspection household scoring and inspection prioritization."""
