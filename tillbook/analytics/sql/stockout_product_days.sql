SELECT product_id, metric_date, active_category, reserved_inventory FROM product_daily WHERE stockout_flag
