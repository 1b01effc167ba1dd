-- Every sales channel record with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(channel_id) AS id, $member(channel_name) AS name
    FROM reference_records WHERE $file_is(sales_channels.json)
), typed AS (
    SELECT upper($text(id)) AS channel_id, upper($text(name)) AS channel_name, * EXCLUDE (id, name) FROM fields
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY channel_id ORDER BY $last_copy_first()) > 1 THEN 'duplicate_channel_id'
    WHEN channel_id IS NULL THEN 'missing_channel_id'
END AS rejection_reason
FROM typed
