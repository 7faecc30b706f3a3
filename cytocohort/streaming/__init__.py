"""Streaming of the cytocohort engine."""
