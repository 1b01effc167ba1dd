"""Schemas and a reader for the corpus tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import project
from tillbook.session import configure_session
from tillbook.sources.files import Location

# Embeddings are not cast, which preserves their stored precision.
COLUMN_TYPES = {
    "documents": {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
    "labels": {"doc_id": "BIGINT", "quality": "INT"},
    "embeddings": {"vec_id": "BIGINT", "embedding": None},
    "pages": {"page_id": "BIGINT", "url": "STRING", "html": "STRING"},
}
DOCUMENT_COLUMNS = tuple(COLUMN_TYPES["documents"])

# Estimated row size for partitioning. The fixed overhead accounts for empty documents.
ROW_BYTES = "coalesce(octet_length(text), 0) + 16L"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns. Also configures the session for the table's size."""
    path = f"{data_dir}/{table}.parquet"
    df = configure_session(spark, Location(spark, path).size()).read.parquet(path)
    cast_exprs = {
        name: f"CAST({name} AS {data_type})" if data_type else name
        for name, data_type in COLUMN_TYPES[table].items()
    }
    return project(df, **cast_exprs)
