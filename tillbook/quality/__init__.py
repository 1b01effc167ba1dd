"""Quality gates that keep bad data out of downstream layers, and reconciliations that account for every row."""
