"""Incremental jobs that apply each numbered batch to the stored tables exactly once."""
