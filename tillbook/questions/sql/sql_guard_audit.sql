WITH stripped AS (
    SELECT *, rtrim(coalesce($text(sql_text), ''), ';') AS bare FROM question_log
), parsed AS (
    SELECT *, $text(bare) AS statement,
        regexp_split_to_array(lower(statement), '[^\pL\pN_]+') AS words,
        regexp_extract_all(
            replace(lower(statement), '.', '. '),
            '[^\pL\pN_](?:from|join|using)[\pZ\t-\r\x{85}]+([a-z_][a-z0-9_]*)[\pZ\t-\r\x{85}]*\.',
            1
        ) AS schemas
    FROM stripped
)
SELECT request_id,
    CASE
        WHEN statement = '' THEN 'EMPTY'
        WHEN contains(statement, ';') THEN 'MULTIPLE_STATEMENTS'
        WHEN words[1] NOT IN ('select', 'with') THEN 'NOT_A_QUERY'
        WHEN list_has_any(words, [
            'insert', 'update', 'delete', 'drop', 'alter', 'create', 'truncate', 'grant', 'revoke', 'copy', 'execute',
            'call', 'merge'
        ]) THEN 'FORBIDDEN_OPERATION'
        WHEN NOT list_contains(schemas, 'gold') THEN 'NO_GOLD_SCHEMA'
        WHEN list_unique(schemas) > 1 THEN 'OTHER_SCHEMA'
        ELSE 'ALLOWED'
    END AS verdict,
    CASE WHEN verdict = 'ALLOWED' THEN statement END AS safe_sql,
    CASE WHEN max_rows IS NULL THEN 100 WHEN max_rows BETWEEN 1 AND 1000 THEN max_rows END AS row_limit
FROM parsed
