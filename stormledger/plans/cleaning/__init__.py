"""Jobs that clean the raw table and normalize it into four entity tables."""
