"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.jaccard_join import JaccardJoin
from tillbook.llm.language_id import LanguageIdentifier
from tillbook.llm.language_model import BloomLanguageModel
from tillbook.llm.mixing import Mix, mix_sources, assign_round_robin_weights
from tillbook.llm.neighbours import VectorIndex
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import QualityClassifier
from tillbook.llm.secret_scan import OPAQUE_RULE, RULES, scan_secrets
from tillbook.llm.tables import read_table
from tillbook.llm.tasks import stored
from tillbook.llm.warc import WebArchive
from tillbook.operators.frames import project
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def _holdout_predicate(num_folds: int, fold: int) -> str:
    """Return a SQL predicate that selects one fold. Documents with a null id belong to no fold."""
    return f"(crc32(string(doc_id)) % {num_folds} <=> {fold})"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in each document by kind and verdict, and list their spans as ``kind:start:end``.

    Each document is treated as a repository owned by its source. ``base_sha256`` hashes the spans detected
    by pattern alone; ``spans`` also includes those detected through ownership.
    """
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )

    def format_spans_sql(findings: str) -> str:
        return f"array_join(transform({findings}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_findings = f"filter(secrets, s -> s.kind <> '{OPAQUE_RULE.kind}')"
    return project(
        scanned,
        "doc_id",
        **{
            f"n_{rule.kind}": f"bigint(size(filter(secrets, s -> s.kind = '{rule.kind}')))"
            for rule in RULES
        },
        base_sha256=f"sha2({format_spans_sql(pattern_findings)}, 256)",
        spans=format_spans_sql("secrets"),
        **{
            f"n_{verdict}": f"bigint(size(filter(secrets, s -> s.verdict = '{verdict}')))"
            for verdict in ("live", "example")
        },
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = project(
        read_table(spark, data_dir, "documents"), "*", held_out=_holdout_predicate(5, 0)
    )
    model = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), count=20
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the bundles back, and return payload metadata with revisit records resolved."""
    archive = WebArchive(spark, archive_dir or new_scratch_path(spark))
    archive.write(read_table(spark, data_dir, "pages"))
    records = stored(
        project(
            archive.records(), "* EXCEPT (url, payload)", size="bigint(length(payload))"
        )
    )
    responses = project(
        records.filter("record_type = 'response'"),
        response="record_id",
        response_page="page_id",
        payload_bytes="size",
    )
    resolved = lookup_join(
        project(records, "*", response="coalesce(refers_to, record_id)"),
        responses,
        ["response"],
    )
    refers_to = "IF(record_type = 'revisit', response_page, NULL)"
    return project(
        resolved,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to=refers_to,
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a bigram model, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _holdout_predicate(7, 2)
    model = BloomLanguageModel.train(docs.filter(f"NOT {held_out}"))
    scores = project(
        model.score(docs), "*", held_out=held_out, train_tokens=f"{model.tokens}L"
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _holdout_predicate(5, 0)
    model = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    predicted = f"int(score >= {MIN_QUALITY_SCORE}D)"
    return project(
        model.score(docs),
        "doc_id",
        held_out=held_out,
        score="score",
        predicted=predicted,
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return mix_sources(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget=1.5,
        most_epochs=2,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, along with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).taken()
