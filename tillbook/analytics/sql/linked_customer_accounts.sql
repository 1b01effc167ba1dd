WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, customer_id FROM silver_web_events WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM members a JOIN members b USING (session_id)
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT customer_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
