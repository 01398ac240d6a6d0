"""Tests for the corpus operators. All test texts and pages are synthetic."""
