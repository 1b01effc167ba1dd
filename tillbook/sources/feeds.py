"""The delivery file path and bronze table for each of the retailer's 19 sources."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """The file path and bronze table that hold one source's raw records."""

    path: str
    bronze_table: str

    @property
    def file_name(self) -> str:
        return self.path.rpartition("/")[2]


FEEDS = {
    "cities": Feed("reference/city_reference.json", "reference_records"),
    "sales_channels": Feed("operational/sales_channels.json", "reference_records"),
    "stores": Feed("operational/stores.json", "reference_records"),
    "promotions": Feed("operational/promotions.json", "reference_records"),
    "products": Feed("operational/products.json", "master_records"),
    "product_categories": Feed("operational/product_categories.json", "master_records"),
    "customers": Feed("operational/customers.json", "master_records"),
    "customer_profiles": Feed("operational/customer_profiles.json", "master_records"),
    "customer_addresses": Feed("operational/customer_addresses.json", "master_records"),
    "orders": Feed("operational/orders.json", "raw_orders"),
    "order_items": Feed("operational/order_items.json", "raw_order_items"),
    "order_promotions": Feed(
        "operational/order_promotions.json", "raw_order_promotions"
    ),
    "payment_events": Feed("events/payment_events.json", "raw_order_events"),
    "refund_events": Feed("events/refund_events.json", "raw_order_events"),
    "return_events": Feed("events/return_events.json", "raw_order_events"),
    "support_events": Feed("events/support_events.json", "raw_order_events"),
    "web_events": Feed("events/web_events.json", "raw_web_events"),
    "inventory_snapshots": Feed("inventory/inventory_snapshots.csv", "raw_inventory"),
    "campaign_spend": Feed("reference/campaign_spend.csv", "raw_campaign_spend"),
}
