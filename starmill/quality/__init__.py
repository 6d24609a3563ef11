"""Profiling, cleaning and auditing of the staging layer."""
