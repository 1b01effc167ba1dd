"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the
last return the ``documents`` schema and drop any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, when

from tillbook.llm.jaccard_join import deduplicate_by_jaccard
from tillbook.llm.language_id import LanguageIdentifier
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import build_standard_mix
from tillbook.llm.secret_scan import redact_text, scan_secrets
from tillbook.llm.tables import DOCUMENT_COLUMNS, read_table
from tillbook.sources.scratch import IterationCheckpointer, scratch_scope

# Set below 0.5 so that bilingual documents pass the filter.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or no dominant language, and fill in missing ``lang`` values.

    The model is trained on the documents that have a language label. If there are none, all rows pass through unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = LanguageIdentifier.fit(docs)
    if not model.languages:
        return docs
    identified_df = model.identify(docs).filter(col("score") >= MIN_LANGUAGE_SHARE)
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact and near duplicates. Rows with a null ID are dropped."""
    return deduplicate_by_jaccard(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples. No rows are dropped, and rows without secrets are unchanged."""
    scanned_df = scan_secrets(
        docs.select(*DOCUMENT_COLUMNS), repository="doc_id", owner="source"
    )
    redacted_df = scanned_df.withColumn("text", redact_text())
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet the per-source targets. Documents with no words are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return build_standard_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences and return the segments with their token IDs."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared scratch directory and read back. The stage's
    intermediate tables and input are released as soon as its output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.materialize(stage(spark, docs, sf_dir))
    return docs
