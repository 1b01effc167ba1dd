-- Every bronze record of the 19 sources with the reason it is rejected for, if any.
SELECT source_entity, raw_record_id, rejection_reason, run_id, loaded_at, source_file, source_row_number,
    is_late_arriving
FROM screened_fields
