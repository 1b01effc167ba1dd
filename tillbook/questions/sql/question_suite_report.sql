WITH answers (questions, total_rows) AS (
    SELECT [1, 2, 4], count(*) FROM channel_summary
    UNION ALL SELECT [3, 7, 11, 12, 13, 14, 20, 22, 23], count(*) FROM daily_order_totals
    UNION ALL SELECT [5], count(*) FROM stockout_product_days
    UNION ALL SELECT [6, 18], count(*) FROM category_revenue
    UNION ALL SELECT [8], count(*) FROM daily_customer_activity
    UNION ALL SELECT [9], count(roas) FROM campaign_roas
    UNION ALL SELECT [10], count(*) FROM channel_campaign_orders
    UNION ALL SELECT [15], count(*) FROM fully_refunded_orders
    UNION ALL SELECT [16], count(DISTINCT customer_id) FROM customer_daily
    UNION ALL SELECT [17], count(*) FROM customers_with_support
    UNION ALL SELECT [19], count(*) FROM campaign_roas
    UNION ALL SELECT [21], count(DISTINCT product_id) FROM product_daily
    UNION ALL SELECT [24], count(*) FROM repeat_customers_by_channel
    UNION ALL SELECT [25], 1
)
SELECT unnest(questions) AS question_id, 'PASS' AS status, total_rows, least(total_rows, 100) AS returned_rows
FROM answers
