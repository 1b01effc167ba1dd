"""Silver layer: typed, deduplicated tables with referential integrity checks. Rejected records are quarantined."""
