"""One query per silver table in a data directory. Validation checks are defined in ``rules``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillbook.operators.frames import project, summarize, union_all
from tillbook.operators.ranking import top_n_rows
from tillbook.plans.layers import publish_silver
from tillbook.silver.rules import EVENT_ENTITY_KEYS
from tillbook.silver.states import STATE_TABLES
from tillbook.warehouse import Warehouse, open_bronze, open_tables

_LINEAGE_COLUMNS = ("raw_record_id", "run_id", "source_file", "source_row_number")


def _load_silver_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return open_tables(spark, data_dir).table(source).drop("loaded_at")


def silver_reference_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted cities, sales channels, stores and promotions used in foreign key checks."""
    cities_df, channels_df, stores_df, promotions_df = open_tables(
        spark, data_dir
    ).tables("cities", "sales_channels", "stores", "promotions")
    entities_df = union_all(
        [
            project(
                cities_df,
                "*",
                source_entity="'cities'",
                entity_id="city_id",
                entity_name="city_name",
            ),
            project(
                channels_df,
                "*",
                source_entity="'sales_channels'",
                entity_id="channel_id",
                entity_name="channel_name",
            ),
            project(
                stores_df,
                "*",
                source_entity="'stores'",
                entity_id="store_id",
                entity_name="store_name",
                store_city_id="city_id",
                kind="location_type",
            ),
            project(
                promotions_df,
                "*",
                source_entity="'promotions'",
                entity_id="promotion_id",
                entity_name="promotion_code",
                kind="promotion_type",
            ),
        ]
    )
    detail_columns = (
        "country",
        "store_city_id",
        "kind",
        "discount_rate",
        "start_date",
        "end_date",
    )
    return entities_df.select(
        "source_entity", "entity_id", "entity_name", *detail_columns, *_LINEAGE_COLUMNS
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded record for each product, if it has a valid price."""
    return _load_silver_table(spark, data_dir, "products")


def silver_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid category history of each known product, with the latest version marked current."""
    return _load_silver_table(spark, data_dir, "product_categories")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, if it has a creation timestamp and a known city."""
    return _load_silver_table(spark, data_dir, "customers")


def silver_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid segment and city history of each known customer, with the latest version marked current."""
    return _load_silver_table(spark, data_dir, "customer_profiles")


def silver_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each address, with each customer's latest addresses marked current."""
    return _load_silver_table(spark, data_dir, "customer_addresses")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently updated version of each order, if it is complete and its foreign keys are valid."""
    return _load_silver_table(spark, data_dir, "orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line with a positive integer quantity and a known order and product."""
    return _load_silver_table(spark, data_dir, "order_items")


def silver_order_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and known promotion, deduplicated so discounts are not double-counted."""
    return _load_silver_table(spark, data_dir, "order_promotions")


def silver_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid payment event for a known order, with its arrival delay."""
    return _load_silver_table(spark, data_dir, "payment_events")


def silver_refund_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid refund event for a known order, with its arrival delay."""
    return _load_silver_table(spark, data_dir, "refund_events")


def silver_return_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid return event for a known order, with its arrival delay."""
    return _load_silver_table(spark, data_dir, "return_events")


def silver_support_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid ticket event for a known customer. The order is optional, but must exist if set."""
    return _load_silver_table(spark, data_dir, "support_events")


def silver_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid web or app event. Customer and order are optional, but must exist if set."""
    return _load_silver_table(spark, data_dir, "web_events")


def silver_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid snapshot per product, location and day. Only store locations get a foreign key check."""
    return _load_silver_table(spark, data_dir, "inventory_snapshots")


def silver_campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported spend per day, campaign and channel. Restatements replace earlier figures."""
    return _load_silver_table(spark, data_dir, "campaign_spend")


def current_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each payment, refund, return and ticket, based only on its latest event."""
    states_df = union_all(
        project(
            df,
            "*",
            state_table=f"'{name}'",
            entity_id=EVENT_ENTITY_KEYS[STATE_TABLES[name]],
        )
        for name, df in open_tables(spark, data_dir).named(STATE_TABLES).items()
    )
    status_columns = ("current_status", "status_occurred_at_utc", "status_event_id")
    return states_df.select(
        "state_table",
        "entity_id",
        *status_columns,
        "order_id",
        "amount",
        "customer_id",
        "reason",
        "raw_record_id",
    )


def missing_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with no accepted snapshot for each product-location pair that has at least one."""
    return open_tables(spark, data_dir).table("missing_inventory_snapshots")


def rejected_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with every rejected record, its first failing rule and its lineage."""
    warehouse = Warehouse(spark, warehouse_dir)
    silver_tables = publish_silver(
        open_bronze(spark, data_dir), warehouse.silver, ["rejected_records"]
    )
    quarantine_df = silver_tables["rejected_records"]
    return quarantine_df.select(
        "source_entity",
        "raw_record_id",
        "rejection_reason",
        "source_record_id",
        *_LINEAGE_COLUMNS[1:],
    )


def rejected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by source and reason, with each source's most frequent reason first."""
    rejected_df = open_tables(spark, data_dir).table("rejected_records")
    counts_df = summarize(
        rejected_df, "source_entity", "rejection_reason", row_count="count(*)"
    )
    return counts_df.orderBy("source_entity", desc("row_count"), "rejection_reason")


def rejected_sample(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` rejected records in file order, for spot-checking after a run."""
    sort_columns = (
        "source_file",
        "source_row_number",
        "source_entity",
        "raw_record_id",
    )
    rejected_df = open_tables(spark, data_dir).table("rejected_records")
    return top_n_rows(
        rejected_df.select(*sort_columns, "rejection_reason", "run_id"),
        sort_columns,
        count,
    )
