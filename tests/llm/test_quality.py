import random
import re
from collections import Counter
from importlib.resources import files

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    is_native_plan,
    kept_clashes,
    get_physical_plan,
    generate_text,
    run_sql,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.quality import apply_quality_rules
from vanelake.llm.queries import quality_report

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", "😀", " ", " ", " ", "\n", "\r\n", "\t", "a b a b a"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [*EDGE_CASE_TEXTS, "again " * 60_000, generate_text(rng, 60_000)]
    result_df = apply_quality_rules(documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (i, *expected_quality_metrics(t)) for i, t in enumerate(texts)
    )


def test_removes_low_quality_lines_and_rejects_only_on_high_loss(spark):
    rng = random.Random(2)
    body = [generate_text(rng, 60), "", generate_text(rng, 40) + " trailing words"]
    noise_lines = [
        "Home | News | Sport | Weather",
        "Back to top",
        "All rights reserved.",
        "BUY!! NOW!! ### $$$.",
        "a heading",
    ]
    texts = [
        "\n".join(noise_lines[:2] + body + noise_lines[2:]),
        "\n".join([generate_text(rng, 6), *noise_lines]),
    ]
    low_loss, high_loss = (
        apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert low_loss.clean_text == "\n".join(body) and low_loss.kept
    removed_counts = (
        low_loss.n_navigation_lines,
        low_loss.n_boilerplate_lines,
        low_loss.n_punctuation_lines,
    )
    assert removed_counts == (2, 1, 2)
    assert (
        high_loss.lost_share > 0.5 and not high_loss.base_failed and not high_loss.kept
    )


def test_preserves_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(random.Random(3), 30)
    docs = add_conflicting_columns(
        documents(spark, [(None, text), (1, text), (1, text), (2, None)]), "KEPT"
    )
    rows = apply_quality_rules(docs).collect()
    assert to_multiset((row.doc_id, row.kept) for row in rows) == {
        (None, True): 1,
        (1, True): 2,
        (2, False): 1,
    }
    assert all(map(kept_clashes, rows))
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_report_matches_reference_sql_and_labels_without_shuffle(spark, sample_data):
    report_df = quality_report(spark, sample_data)
    assert is_native_plan(report_df) and "Exchange" not in get_physical_plan(report_df)
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    expected = run_sql(
        files("vanelake.llm") / "quality_counts.sql", sample_data, "documents"
    )
    assert to_multiset(row[:7] for row in rows_by_id.values()) == expected
    labels = [
        row
        for row in read_sample_rows(sample_data, "labels")
        if not rows_by_id[row["doc_id"]][6]
    ]
    assert sum(
        rows_by_id[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.98 * len(labels)
