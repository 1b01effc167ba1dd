"""Detect credentials in text and separate leaks from examples by their ownership across the corpus.

A value found in many repositories of many owners is treated as an example copied from documentation.
A random-looking value found in only a few is probably live. The scan uses only built-in Spark
functions, and only hashes of the values are shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    expr,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    rlike,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.tasks import stored
from tillbook.operators.frames import project, summarize
from tillbook.operators.joins import lookup_join

MASK = "[REDACTED]"


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule for one kind of secret. The value group must end the match and meet the minimum length."""

    kind: str
    pattern: str
    value_group: int = 0
    shortest_value: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    DetectionRule("assign", _ASSIGNMENT_PATTERN, value_group=2, shortest_value=6),
    DetectionRule("access", r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", r"[0-9a-f]{24,}"),
)
# This pattern is too broad on its own, so a match is reported only if its verdict is live.
OPAQUE_RULE = DetectionRule("opaque", r"[A-Za-z0-9+_-]{20,}={0,2}")

# Matches non-adjacent digits or frequent case changes. Each run is scanned once, so matching takes linear time.
_MIXED_CHARACTERS_PATTERN = "[0-9][^0-9]++[0-9]|[a-z][A-Z]([a-z]++[A-Z]){3}|^AKIA"
_LOOKS_RANDOM = f"value RLIKE '{_MIXED_CHARACTERS_PATTERN}' AND size(array_distinct(split(value, ''))) >= 8"
_CHUNK_CHARACTERS = 1024
_DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"
_FINDING_FIELDS = (
    "start",
    "rule",
    "end",
    "kind",
    "value_start",
    "verdict",
    "repositories",
    "owners",
)


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_repos: int = 5,
    min_example_owners: int = 3,
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each row's ``text``, sorted by ``start`` and then rule order.

    Each finding has a ``kind`` and spans ``[start, end)`` in zero-based code points; its value begins
    at ``value_start``. ``repositories`` and ``owners`` count the distinct repositories and owners that
    contain the same value across the corpus. The ``verdict`` is ``example`` if both counts meet their
    thresholds, otherwise ``live`` if the value looks random, otherwise ``weak``.

    Null text has no findings. A null owner or repository counts as one distinct value. Duplicate rows
    count once, and each row gets the findings for its own text. An existing ``secrets`` column is replaced.
    """
    candidates = stored(_candidates(docs, repository, owner))
    repos_per_owner = summarize(
        candidates.select("hash", "owner", "repository").distinct(),
        "hash",
        "owner",
        held="count(*)",
    )
    ownership = summarize(
        repos_per_owner, "hash", repositories="sum(held)", owners="count(*)"
    )
    is_example = (
        f"repositories >= {min_example_repos} AND owners >= {min_example_owners}"
    )
    classified = project(
        lookup_join(candidates, ownership, ["hash"]),
        "*",
        verdict=f"CASE WHEN {is_example} THEN 'example' WHEN looks_random THEN 'live' ELSE 'weak' END",
    )
    findings = classified.filter(f"kind <> '{OPAQUE_RULE.kind}' OR verdict = 'live'")
    doc_findings = summarize(
        findings,
        "_document",
        _findings=f"sort_array(collect_set(struct({', '.join(_FINDING_FIELDS)})))",
    )
    joined = lookup_join(
        docs.drop("_findings").withColumn("_document", expr(_DOCUMENT_KEY)),
        doc_findings,
        ["_document"],
    )
    return joined.withColumn("secrets", expr("coalesce(_findings, array())")).drop(
        "_document", "_findings"
    )


def redact_text(mask: str = MASK) -> Column:
    """Return a scanned row's ``text`` with all non-example secret values masked. Overlapping values share one mask."""
    secrets = "filter(secrets, s -> s.verdict <> 'example')"
    # With starts and ends sorted independently, each unmasked span runs from one end to the next start.
    ends = f"array(0) || sort_array({secrets}.end)"
    starts = f"sort_array({secrets}.value_start) || array(length(text))"
    gaps = f"filter(zip_with({ends}, {starts}, (low, high) -> (low, high)), gap -> gap.low <= gap.high)"
    # Indexing by code point scans from the start of the string, so extract the gaps from short chunks.
    chunk_size = _CHUNK_CHARACTERS
    gap_chunks = f"array_join(slice(chunks, int(gap.low / {chunk_size}) + 1, int((gap.high - gap.low) / {chunk_size}) + 2), '')"
    gap_texts = f"transform({gaps}, gap -> substr({gap_chunks}, gap.low % {chunk_size} + 1, gap.high - gap.low))"
    unmasked = expr(
        f"transform(array(regexp_extract_all(text, '(?s).{{1,{chunk_size}}}', 0)), chunks -> {gap_texts})[0]"
    )
    return when(expr(f"size({secrets}) > 0"), array_join(unmasked, mask)).otherwise(
        col("text")
    )


def _find_matches(rule_index: int, rule: DetectionRule) -> Column:
    """Return all matches of a rule, each with the offset of its end from the end of the previous match."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.value_group).alias("value"),
    )

    def build_match_struct(part: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            match_index.alias("place"),
            (length(part.gap) + length(part.whole)).alias("advance"),
            length(part.whole).alias("length"),
            when(length(part.value) >= rule.shortest_value, part.value).alias("value"),
        )

    return when(rlike("text", pattern), transform(parts, build_match_struct)).otherwise(
        array()
    )


def _candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return one row per match, with its position and the hash of its value.

    No built-in function returns the positions of all matches, so they are computed as a running sum
    of the lengths of the matches and the gaps between them.
    """
    # Hash the text in a separate projection; otherwise it would be copied and rehashed for every match.
    ownership_cols = [col(repository).alias("repository"), col(owner).alias("owner")]
    keyed = docs.select("text", expr(_DOCUMENT_KEY).alias("_document"), *ownership_cols)
    matches = concat(
        *(
            _find_matches(rule_index, rule)
            for rule_index, rule in enumerate((*RULES, OPAQUE_RULE))
        )
    )
    exploded = keyed.select(
        "_document", "repository", "owner", inline_outer(matches)
    ).filter("length > 0")
    hashed = project(
        exploded,
        "*",
        hash="sha2(value, 256)",
        value_length="length(value)",
        looks_random=_LOOKS_RANDOM,
    )
    by_document = hashed.drop("value").distinct().repartition("_document")
    end_expr = "int(sum(advance) OVER (PARTITION BY _document, repository, owner, rule ORDER BY place))"
    with_offsets = project(by_document, "*", end=end_expr).filter("hash IS NOT NULL")
    ranked = project(
        with_offsets,
        "*",
        first_rule="min(rule) OVER (PARTITION BY _document, end, value_length)",
    )
    return project(
        ranked.filter(
            f"kind <> '{OPAQUE_RULE.kind}' OR (looks_random AND rule = first_rule)"
        ),
        *(
            "_document",
            "repository",
            "owner",
            "rule",
            "kind",
            "end",
            "hash",
            "looks_random",
        ),
        start="end - length",
        value_start="end - value_length",
    )
