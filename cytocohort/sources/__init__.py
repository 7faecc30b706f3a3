"""Sources of the cytocohort engine."""
