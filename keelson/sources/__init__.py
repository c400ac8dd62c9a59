"""Readers of the landed sources and sinks for the report outputs."""
