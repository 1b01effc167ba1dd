SELECT * EXCLUDE (loaded_at, rejection_reason) FROM screened_inventory_snapshots WHERE rejection_reason IS NULL
