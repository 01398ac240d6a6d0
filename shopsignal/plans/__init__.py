"""Scheduled jobs that process the files in a landing folder into a namespace of output tables."""
