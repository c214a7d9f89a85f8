import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    kept_clashes,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm.prefix_free import (
    HASHED_BYTES,
    Corpus,
    find_triggers,
    argsort_suffixes,
)
from vanelake.llm.queries import repeated_passage_report
from vanelake.llm.repeated_passages import remove_repeated_passages

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 12, b"0123456789abcdef"]),
    max_size=14,
).map(b"".join)


def expected_passage_removal(texts, n):
    """Yield the removed byte spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(c[i : i + n]) for c in contents for i in range(len(c) - n + 1)
    )
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - n + 1):
            if window_counts[hash(content[i : i + n])] > 1:
                mask[i : i + n] = b"\1" * n
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield spans, bytes(byte for byte, removed in zip(content, mask) if not removed)


def make_repeated_passage_corpus(n):
    rng = random.Random(n)

    def random_text(size):
        return "".join(rng.choices("abcdefgh \0", k=size))

    exact = random_text(n)
    short = random_text(n - 1)
    common = random_text(2 * n)
    repeated = random_text(3 * n)
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{exact}2",
        f"3{exact}4",
        f"1{short}2",
        f"3{short}4",
        exact,
    ]
    texts += [
        "q" * n,
        "r" * (n + 1),
        "st" * (2 * n),
        f"{repeated}-{repeated}{random_text(n)}",
    ]
    texts += [
        repeated[: n // 2],
        repeated[n // 2 : n],
        generate_text(rng, 40_000) + common,
    ]
    texts += [
        random_text(rng.randrange(n)) + common[rng.randrange(9) :] + random_text(n)
        for _ in range(60)
    ]
    blocks = [random_text(rng.randrange(n // 5, n)) for _ in range(6)]
    texts += ["".join(rng.choices(blocks, k=5)) + random_text(3) for _ in range(40)]
    rows = list(enumerate(texts))
    return [
        *rows,
        *[(-1, random_text(2 * n))] * 2,
        (None, random_text(n) + common),
        (8, random_text(2 * n)),
    ]


@pytest.mark.parametrize(
    "n, options",
    [(200, {}), (200, {"hot_count": 1, "crowd_size": 3}), (19, {"crowd_size": 5})],
    ids=["usual", "crowded triggers", "short windows"],
)
def test_removed_bytes_match_brute_force(spark, n, options):
    rows = make_repeated_passage_corpus(n)
    docs = add_conflicting_columns(documents(spark, rows), "removed")
    actual = remove_repeated_passages(docs, n, **options).collect()
    expected = expected_passage_removal([text for _, text in rows], n)
    assert to_multiset(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept_bytes)) for r in actual
    ) == to_multiset((doc_id, *removal) for (doc_id, _), removal in zip(rows, expected))
    assert all(map(kept_clashes, actual))


def test_sample_corpus_report_matches_brute_force(spark, sample_data):
    rows = read_sample_rows(sample_data, "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, expected_passage_removal([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (row["doc_id"], size, size - len(kept_bytes), len(spans), digest)
        )
    assert to_multiset(
        repeated_passage_report(spark, sample_data).collect()
    ) == to_multiset(expected)


def test_kept_text_drops_partial_utf8_characters(spark):
    passage = generate_text(random.Random(6), 60)
    docs = documents(spark, [f"one é{passage}ä end", f"two ũ{passage}ö stop"])
    rows = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == ["one  end", "two  stop"]
    assert rows[0].kept_bytes == b"one \xc3\xa4 end"


def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=5).filter(any), st.integers(9, 14)
)
def test_prefix_free_parsing_sorts_all_suffixes(texts, width):
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    order = argsort_suffixes(Corpus.of(texts), np.arange(len(suffixes)), width)
    assert [suffixes[i] for i in order] == sorted(suffixes)


@given(st.binary(min_size=40) | REPETITIVE_BYTES, st.integers(9, 30))
def test_gap_between_triggers_is_bounded(text, width):
    triggers = find_triggers(Corpus.of([text]), width)
    assert np.diff([-1, *triggers, len(text) - width + 1]).max() <= width - HASHED_BYTES
