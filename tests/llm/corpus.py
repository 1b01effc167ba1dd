"""Helpers for building small test corpora. All texts, languages and sources are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.crosscheck import build_duckdb_sql
from tillbook.llm.tables import COLUMN_TYPES

SYLLABLES = {
    "north": "sk jo rv ik ul øy st ad nn eg".split(),
    "south": "ma li ta ño ra be cu os ía del".split(),
    "east": "ка ми то ра ви зо ну ел ша ди".split(),
}
BLANK_TEXTS = [None, "", " \t\r\n"]

_ARROW_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Names that collide with the operators' output and internal columns.
_CONFLICTING_COLUMNS = "block shard size score key end copy secrets signature document whole digest _document _findings".split()


def generate_words(
    rng: random.Random, num_words: int, language: str = "south"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(
    rng: random.Random, num_sentences: int, language: str = "south"
) -> str:
    """Generate random sentences of 3 to 14 words, with a few sentences per line."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(3, 14), language)).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).rstrip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source, n_chars) rows, where trailing fields may be omitted.

    Unrelated extra columns are added to expose column name collisions.
    """
    table = pa.Table.from_pylist(
        [dict(zip(_ARROW_TYPES, row)) for row in rows], pa.schema(_ARROW_TYPES)
    )
    extra_columns = (f"'unrelated' AS {name}" for name in _CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def run_corpus_query(
    query_name: str, data_dir: str, **extra_tables: pa.Table
) -> duckdb.DuckDBPyRelation:
    """Run a named DuckDB query on the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in filter(
        Path.exists,
        (Path(data_dir, f"{table_name}.parquet") for table_name in COLUMN_TYPES),
    ):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    for table_name, table in extra_tables.items():
        connection.register(table_name, table)
    return connection.sql(build_duckdb_sql(query_name))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    return bool(
        re.search(
            "EvalPython|InArrow|InPandas",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
