"""Clickstream processing: enrichment, recent activity, sessions, data quality and traffic sketches."""
