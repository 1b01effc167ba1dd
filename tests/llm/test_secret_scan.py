"""Test secret scanning against a Python regex reference implementation."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.corpus import BLANK_TEXTS, create_documents_df, uses_python_worker
from tillbook.llm.queries import secret_findings
from tillbook.llm.secret_scan import redact_text, scan_secrets

# All credentials in this file are fake test values.
EXAMPLE_ACCESS_KEY = "AKIA" + "MADEUP4TESTS7ONLY"
LEAKED_HEX = "0f1e2d3c4b5a69788796a5b4c3d2"
OPAQUE_TOKEN = "zq_8Kx2Vw9Lm4Rt7Yp1Hs6Gd3N"

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_rows(spark, rows):
    return scan_secrets(
        create_documents_df(spark, rows), repository="doc_id", owner="source"
    )


def test_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_key",
        "ſecret",
        "=",
        " = ",
        ':"',
        "'",
        " ",
        "\n",
        "😀é",
        "abc",
        "AKIA",
    ]
    texts = [
        "".join(
            rng.choices([*parts, EXAMPLE_ACCESS_KEY, LEAKED_HEX], k=rng.randint(1, 25))
        )
        for _ in range(400)
    ]
    texts += [
        *BLANK_TEXTS,
        "token=token = abcdefgh",
        LEAKED_HEX[:23],
        f"é {LEAKED_HEX} " * 5000,
    ]
    rows = [*enumerate(texts), (None, LEAKED_HEX), (None, f" {EXAMPLE_ACCESS_KEY}")]
    rows += [(1, LEAKED_HEX), (1, LEAKED_HEX, None, "a")]
    scanned_df = scan_rows(spark, [*rows, *rows[:20]])
    assert not uses_python_worker(scanned_df)
    scanned_rows = scanned_df.collect()
    assert len(scanned_rows) == len(rows) + 20
    for row in scanned_rows:
        assert [
            (s.kind, s.start, s.end) for s in row.secrets if s.kind != "opaque"
        ] == reference_spans(row.text)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    rows = [
        *[
            (
                number,
                f"see {EXAMPLE_ACCESS_KEY} and x{OPAQUE_TOKEN}",
                None,
                f"owner{number % 3}",
            )
            for number in range(5)
        ],
        *[
            (number, f"é token = '{LEAKED_HEX}' end", None, "careless")
            for number in range(10, 40)
        ],
        (
            50,
            f"bearer {OPAQUE_TOKEN}, password=changeme internationalisations",
            None,
            None,
        ),
        (51, "nothing to see"),
        (52, None),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in scan_rows(spark, rows).withColumn("text", redact_text()).collect()
    }
    verdicts = {
        doc_id: [(s.kind, s.verdict, s.repositories, s.owners) for s in row.secrets]
        for doc_id, row in rows_by_id.items()
    }
    assert verdicts[0] == [("access", "example", 5, 3)]
    assert verdicts[10] == [("assign", "live", 30, 1), ("hex", "live", 30, 1)]
    assert verdicts[50] == [("opaque", "live", 1, 1), ("assign", "weak", 1, 1)]
    assert [rows_by_id[doc_id].text for doc_id in (0, 10, 50, 51, 52)] == [
        rows[0][1],
        "é token = '[REDACTED]' end",
        "bearer [REDACTED], password=[REDACTED] internationalisations",
        "nothing to see",
        None,
    ]


def test_redacts_exact_values_including_overlapping_and_adjacent_spans(spark):
    rng = random.Random(1)
    parts = [
        "token=",
        "😀é\n" * 150,
        " ",
        "Z",
        EXAMPLE_ACCESS_KEY,
        LEAKED_HEX,
        OPAQUE_TOKEN,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(200)]
    for row in (
        scan_rows(spark, enumerate(texts))
        .withColumn("masked", redact_text("#"))
        .collect()
    ):
        expected, cursor = "", 0
        for start, end in sorted(
            (secret.value_start, secret.end) for secret in row.secrets
        ):
            expected += f"{row.text[cursor:start]}#" if start >= cursor else ""
            cursor = max(cursor, end)
        assert row.masked == expected + row.text[cursor:]


def test_scales_linearly_with_candidate_size_and_count(spark):
    texts = ["a" * 1_000_000, f"é {LEAKED_HEX} " * 100_000]
    redacted_rows = (
        scan_rows(spark, enumerate(texts)).select("doc_id", redact_text("#")).collect()
    )
    assert dict(redacted_rows) == {0: "#", 1: "é # " * 100_000}


def test_empty_input_returns_no_rows(spark):
    assert scan_rows(spark, []).collect() == []


def test_sample_corpus_findings_match_reference_regexes(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    findings = secret_findings(spark, sample_dir).collect()
    assert len(findings) == len(texts) and any(row.n_live for row in findings)
    for row in findings:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
