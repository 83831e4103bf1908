"""Readers and writers for CSV exports and the warehouse directory that stores job outputs."""
