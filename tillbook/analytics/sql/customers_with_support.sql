SELECT customer_id, sum(support_contacts)::BIGINT AS support_contacts
FROM customer_daily GROUP BY ALL HAVING sum(support_contacts) > 0
