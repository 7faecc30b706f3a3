"""Operators of the cytocohort engine."""
