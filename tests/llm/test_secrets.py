"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    is_native_plan,
    kept_clashes,
    add_conflicting_columns,
)
from vanelake.llm.queries import secret_report
from vanelake.llm.secrets import redacted, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
DETECTION_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX_SECRET = "9f3b0c6a43eb78aa99cbd704"
OPAQUE_TOKEN = "Zq8LmP3xTv7RkW2nYs5HgJ9d"


def expected_secret_spans(text):
    return sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(DETECTION_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def create_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")


def test_report_matches_regex_scan_for_edge_case_and_long_texts(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abc",
        "😀é",
        "\n",
        "AKIA",
    ]
    fragments += [
        HEX_SECRET,
        HEX_SECRET[1:],
        "AKIA" + "Q7" * 8,
        "AKIA" + "Q" * 15,
        "token=token = abcdefg",
    ]
    fragments += ["ſecret"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                f"é secret: {HEX_SECRET} " * 20_000,
                "a" * 3_000_000,
            ]
        )
    )
    rows += [*rows[:20], (None, texts[0]), (1, f"x {HEX_SECRET}")]
    docs = documents(spark, rows).withColumn("source", F.lit(None).cast("string"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = secret_report(spark, str(tmp_path))
    assert is_native_plan(report_df)

    def build_expected_row(doc_id, text):
        spans = expected_secret_spans(text)
        counts = (sum(rank == kind for _, rank, _ in spans) for kind in range(3))
        serialized_spans = ",".join(span for _, _, span in spans)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    def extract_base_fields(row):
        return *row[:5], ",".join(
            s for s in row.spans.split(",") if not s.startswith("opaque")
        )

    assert to_multiset(map(extract_base_fields, report_df.collect())) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [(i, f"owner{i}", f"see {HEX_SECRET} and {OPAQUE_TOKEN}") for i in range(6)]
    rows += [
        (10 + i, "one", f"use {HEX_SECRET[::-1]} or {OPAQUE_TOKEN[::-1]}")
        for i in range(200)
    ]
    rows += [(1000 + i, f"owner{i}", "token=k3J9x0Qw7L") for i in range(2)] * 3
    rows += [(2000, None, "password = changeme")]
    findings_df = scan_secrets(create_documents_df(spark, rows)).select(
        F.inline("secrets")
    )
    assert to_multiset(
        findings_df.select("kind", "n_owners", "n_repositories", "verdict").collect()
    ) == {
        ("hex", 6, 6, "example"): 6,
        ("hex", 1, 200, "live"): 200,
        ("opaque", 1, 200, "live"): 200,
        ("assign", 2, 2, "shared"): 6,
        ("assign", 1, 1, "placeholder"): 1,
    }


def test_redaction_masks_overlapping_findings_once_and_preserves_other_columns(spark):
    expected_by_text = {
        f'é token = "{HEX_SECRET}" and {HEX_SECRET}': 'é token = "<SECRET>" and <SECRET>',
        f"{HEX_SECRET} 😀 secret=x{HEX_SECRET}y{HEX_SECRET}z!": "<SECRET> 😀 secret=<SECRET>!",
        "nothing": "nothing",
        None: None,
    }
    docs = add_conflicting_columns(
        create_documents_df(spark, [(1, "a", text) for text in expected_by_text]),
        "secrets",
        "owner",
    )
    masked = redacted(F.col("text"), F.col("secrets"))
    rows = scan_secrets(docs).withColumn("masked", masked).collect()
    assert {row.text: row.masked for row in rows} == expected_by_text
    assert all(map(kept_clashes, rows))


def test_empty_input_produces_no_findings(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = create_documents_df(spark, [(1, "a", f'😀 token = "{HEX_SECRET}"')])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report_row = secret_report(spark, str(tmp_path)).first()
    assert report_row.spans == "assign:2:35,hex:11:35"
    assert (
        report_row.base_sha256 == hashlib.sha256(report_row.spans.encode()).hexdigest()
    )
