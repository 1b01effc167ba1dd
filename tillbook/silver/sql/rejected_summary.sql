SELECT source_entity, rejection_reason, count(*) AS row_count FROM rejected_records GROUP BY ALL
