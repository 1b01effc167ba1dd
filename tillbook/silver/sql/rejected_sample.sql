SELECT row_number() OVER (ORDER BY source_file, source_row_number, source_entity, raw_record_id)::INT AS position,
    source_file, source_row_number, source_entity, raw_record_id, rejection_reason, run_id
FROM rejected_records
QUALIFY position <= 20
