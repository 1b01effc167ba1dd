"""Bronze layer: validate delivered files and store their raw records."""
