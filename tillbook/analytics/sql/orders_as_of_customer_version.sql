SELECT order_id, o.customer_id, ordered_at_utc, profile.customer_segment AS segment_at_order,
    profile.valid_from_utc AS profile_valid_from, address_id, address.city_id, country,
    today.customer_segment AS current_segment
FROM silver_orders o
LEFT JOIN silver_customer_profiles profile
    ON profile.customer_id = o.customer_id AND ordered_at_utc BETWEEN profile.valid_from_utc AND profile.valid_to_utc
LEFT JOIN silver_customer_addresses address
    ON address.customer_id = o.customer_id AND ordered_at_utc BETWEEN address.valid_from_utc AND address.valid_to_utc
LEFT JOIN silver_cities city ON city.city_id = address.city_id
LEFT JOIN silver_customer_profiles today ON today.customer_id = o.customer_id AND today.is_current
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY profile.valid_from_utc DESC, address.valid_from_utc DESC, address_id DESC
) = 1
