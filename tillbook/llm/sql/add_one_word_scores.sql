WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, ' end ')) AS token FROM document_words
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE doc_id IN (SELECT doc_id FROM training_ids) GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
