"""Plans of the cytocohort engine."""
