-- Without the readable label of each record, whose form is not fixed.
SELECT * EXCLUDE (loaded_at, is_late_arriving) FROM screened_records WHERE rejection_reason IS NOT NULL
