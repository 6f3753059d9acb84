"""Summaries, peer comparisons and lookups for the dashboard."""
