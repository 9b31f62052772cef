"""Condition rates, timelines and cohorts."""
