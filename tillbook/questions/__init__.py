"""The question service: validated, row-limited SQL queries over the gold tables."""
