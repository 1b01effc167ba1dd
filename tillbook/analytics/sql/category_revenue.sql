SELECT active_category, sum(gross_revenue)::DECIMAL(24,2) AS gross_revenue, sum(net_revenue) AS net_revenue,
    sum(gross_revenue) - sum(net_revenue) AS refund_amount
FROM product_daily GROUP BY ALL
