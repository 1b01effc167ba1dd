"""Schemas and readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.session import RECORD_EXPANSION_FACTOR, configure_session
from tillbook.sources.files import Location

LINEAGE_COLUMNS = (
    "raw_record_id",
    "run_id",
    "loaded_at",
    "source_file",
    "source_row_number",
)
EVENT_PAYLOAD_FIELDS = (
    "order_id",
    "payment_id",
    "refund_id",
    "return_id",
    "ticket_id",
    "customer_id",
    "amount",
    "reason",
)
BYTES_PER_MICRO_BATCH_AND_CORE = 512 * 1024 * 1024

_LINEAGE_SCHEMA = "raw_record_id BIGINT, run_id STRING, loaded_at TIMESTAMP, source_file STRING, source_row_number INT"
_EVENT_FIELDS = ("event_id", "event_type", "occurred_at_utc", "ingested_at_utc")


def string_columns_ddl(*columns: str) -> str:
    """Return a DDL fragment that declares each column as STRING."""
    return ", ".join(f"{column} STRING" for column in columns)


def _bronze(*columns: str) -> str:
    return f"{_LINEAGE_SCHEMA}, {string_columns_ddl(*columns)}"


BRONZE_SCHEMAS = {
    "reference_records": _bronze("raw_payload"),
    "master_records": _bronze("raw_payload"),
    "raw_orders": _bronze(
        "order_id",
        "customer_id",
        "sales_channel",
        "store_id",
        "status",
        "shipping_revenue",
        "ordered_at_utc",
        "updated_at_utc",
    ),
    "raw_order_items": _bronze(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "item_discount_amount",
    ),
    "raw_order_promotions": _bronze("order_id", "promotion_id", "discount_amount"),
    "raw_order_events": f"{_bronze(*_EVENT_FIELDS)}, payload STRUCT<{string_columns_ddl(*EVENT_PAYLOAD_FIELDS)}>",
    "raw_web_events": _bronze(
        *_EVENT_FIELDS,
        "session_id",
        "customer_id",
        "order_id",
        "campaign_id",
        "channel",
    ),
    "raw_inventory": _bronze(
        "product_id",
        "location_id",
        "snapshot_date",
        "available_quantity",
        "reserved_quantity",
        "unit_cost",
    ),
    "raw_campaign_spend": _bronze(
        "spend_date", "campaign_id", "channel", "spend_amount"
    ),
}

SCHEMAS = {
    **BRONZE_SCHEMAS,
    "delivered_files": "file_id BIGINT, delivery_id BIGINT, file_path STRING, modified_at TIMESTAMP, file_text STRING",
    "run_reports": (
        "report_id BIGINT, run_id STRING, report_kind STRING, reported_at TIMESTAMP, trigger_id STRING, "
        "stage_name STRING, status STRING, error_message STRING, metric_name STRING, metric_value BIGINT"
    ),
    "question_log": "request_id BIGINT, asked_at TIMESTAMP, question STRING, max_rows INT, sql_text STRING",
    "assistant_log": (
        "request_id BIGINT, asked_at TIMESTAMP, question STRING, max_rows INT, sql_text STRING, "
        "explanation STRING, repair STRUCT<sql_text STRING, explanation STRING>"
    ),
    "saved_questions": "saved_id BIGINT, question STRING, sql_text STRING, explanation STRING",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. As a side effect, configure the session for the table's size."""
    path = f"{data_dir}/{table}.parquet"
    df = (
        configure_session(spark, RECORD_EXPANSION_FACTOR * Location(spark, path).size())
        .read.schema(SCHEMAS[table])
        .parquet(path)
    )
    return repartition_if_few_splits(df) if table == "delivered_files" else df


def repartition_if_few_splits(files_df: DataFrame) -> DataFrame:
    """Repartition newly read files across all cores if there are too few splits. Shuffling is cheaper than parsing."""
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(num_cores, "file_id")
        if 2 * files_df.rdd.getNumPartitions() <= num_cores
        else files_df
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with micro-batches sized to the cluster."""
    batch_bytes = BYTES_PER_MICRO_BATCH_AND_CORE * spark.sparkContext.defaultParallelism
    # The default maxFileAge skips files a week older than the newest one, which would drop late-arriving files.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    path = f"{data_dir}/{table}.parquet"
    location = Location(spark, path)
    reader = create_file_stream_reader(
        configure_session(spark, location.size())
    ).schema(SCHEMAS[table])
    # A file stream requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if location.is_file() else path)
