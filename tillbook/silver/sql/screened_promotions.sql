-- Every promotion record with the reason it is rejected for, if any.
WITH fields AS (
    SELECT $lineage(), $member(promotion_id) AS id, $member(promotion_code) AS code, $member(promotion_type) AS kind,
        $member(discount_rate) AS rate, $member(start_date) AS starts, $member(end_date) AS ends
    FROM reference_records WHERE $file_is(promotions.json)
), typed AS (
    SELECT $text(id) AS promotion_id, upper($text(code)) AS promotion_code, lower($text(kind)) AS promotion_type,
        $number(rate) AS discount_rate, $date(starts) AS start_date, $date(ends) AS end_date,
        * EXCLUDE (id, code, kind, rate, starts, ends)
    FROM fields
)
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY promotion_id ORDER BY $last_copy_first()) > 1 THEN 'duplicate_promotion_id'
    WHEN promotion_id IS NULL OR (start_date <= end_date) IS NOT TRUE THEN 'invalid_promotion'
END AS rejection_reason
FROM typed
