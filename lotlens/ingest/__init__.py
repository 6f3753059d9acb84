"""Ingest raw assessment rolls and sales sheets into clean, typed, keyed tables."""
