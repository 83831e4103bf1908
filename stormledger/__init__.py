"""Spark jobs that turn raw CSV files of disaster housing-aid registrations into ranked inspection queues."""

__version__ = "0.1.0"
