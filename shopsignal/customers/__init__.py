"""Customers: profiles, privacy, households, audiences, segments and lookalikes."""
