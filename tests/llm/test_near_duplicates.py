import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    kept_clashes,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from vanelake.llm import near_duplicates
from vanelake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from vanelake.llm.queries import near_duplicate_groups
from vanelake.llm.set_trie import SetTrie, WeightedTokenSet
from vanelake.llm.shingles import (
    TOKEN_DTYPE,
    ShortIds,
    select_prefilter_shingles,
    build_shingle_sets,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_duplicate_groups(rows, width=5, min_percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    neighbors = defaultdict(set)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if not a.isdisjoint(b) and 100 * len(a & b) >= min_percent * len(a | b):
                neighbors[i].add(j)
                neighbors[j].add(i)
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            neighbors[i]
        )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    rng = random.Random(4)
    shared_suffix = generate_text(rng, 40)
    base_text = generate_text(rng, 110)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B c\nD",
        "É x",
        "é x",
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(150)]
    texts += [
        f"{generate_text(rng, rng.randrange(1, 14))} {shared_suffix}" for _ in range(60)
    ]
    chain_words = [f"w{i}" for i in range(400)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    at_and_below_threshold = [("p", 84), ("p", 104), ("q", 83), ("q", 104)]
    texts += [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in at_and_below_threshold
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[:8],
        (None, base_text),
        (None, "without an id"),
        (rows[0][0], "same id"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_load": 6_000, "hot_count": 1},
        {"shingle_words": 2, "min_percent": 50},
    ],
    ids=["usual", "split into small blocks", "loose"],
)
def test_groups_and_link_counts_match_brute_force(spark, options):
    rows = make_near_duplicate_corpus()
    groups_df = group_near_duplicates(
        add_conflicting_columns(documents(spark, rows), "size"), **options
    )
    width = options.get("shingle_words", 5)
    min_percent = options.get("min_percent", 80)
    assert to_multiset(groups_df.collect()) == to_multiset(
        expected_duplicate_groups(rows, width, min_percent)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_data, "documents")
    ]
    assert to_multiset(
        near_duplicate_groups(spark, sample_data).collect()
    ) == to_multiset(expected_duplicate_groups(rows))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(5)
    a, b, c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (7, a),
        (3, apply_random_edits(rng, a, 1)),
        (None, a),
        (5, b),
        (5, b),
        (None, c),
    ]
    rows += [(8, ""), (9, None)]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "tags", F.create_map(F.lit(1), "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        rows[i] for i in (1, 3, 5, 6, 7)
    )
    assert all(map(kept_clashes, actual))


def test_clique_deduplication_keeps_smallest_id_per_component(spark):
    rows = make_near_duplicate_corpus()[:-11]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), block_load=3_000
    ).select("doc_id")
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        {(min_id,) for _, _, min_id, _ in expected_duplicate_groups(rows)}
    )


def test_counts_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    def spy_tiles(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    tile_dfs = []
    original_tiles = near_duplicates._tiles
    words = generate_text(random.Random(23), 150).split()
    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    texts = [
        " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]])
        for i in range(3_000)
    ]
    groups_df = group_near_duplicates(documents(spark, texts)).select(
        "component_id", "n_links"
    )
    assert (
        to_multiset(groups_df.collect()) == {(0, 2_999): 3_000}
        and tile_dfs[0].isEmpty()
    )


def test_shuffles_full_text_only_for_distinct_prefilter_candidates(spark, monkeypatch):
    def spy_shared_tokens(texts_df, *args):
        shuffled_texts.extend(row.text for row in texts_df.collect())
        return original_shared_tokens(texts_df, *args)

    shuffled_texts = []
    original_shared_tokens = near_duplicates.shared_tokens
    rng = random.Random(24)
    monkeypatch.setattr(near_duplicates, "shared_tokens", spy_shared_tokens)
    footer = generate_text(rng, 20)
    base_text = generate_text(rng, 300)
    edited_text = apply_random_edits(rng, base_text, 2)
    unrelated_texts = [f"{generate_text(rng, 300)} {footer}" for _ in range(40)]
    rows = list(
        enumerate(
            [base_text, edited_text, base_text, *unrelated_texts, *unrelated_texts]
        )
    )
    groups_df = group_near_duplicates(documents(spark, rows))
    assert to_multiset(groups_df.collect()) == to_multiset(
        expected_duplicate_groups(rows)
    )
    assert sorted(shuffled_texts) == sorted([base_text, edited_text])


def test_finds_link_when_prefilter_selects_only_differing_shingles(spark):
    words = [f"w{i}" for i in range(300)]
    selected_counts = [
        len(select_prefilter_shingles(hashes, 80))
        for hashes in build_shingle_sets(pa.array(words), 1)
    ]
    selected, unselected = (
        [w for w, n in zip(words, selected_counts) if n == count] for count in (1, 0)
    )
    word_lists = [
        unselected[:80],
        unselected[:80] + selected[:20],
        unselected[:80] + selected[20:41],
    ]
    groups_df = group_near_duplicates(
        documents(spark, list(map(" ".join, word_lists))), shingle_words=1
    )
    assert sorted(groups_df.collect()) == [
        (0, 80, 0, 1),
        (1, 100, 0, 1),
        (2, 101, 2, 0),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)), min_size=2
    ),
    st.integers(30, 100),
)
def test_set_trie_matches_brute_force(set_specs, min_percent):
    def sum_weights(tokens):
        return sum(1 + token % 3 for token in tokens)

    def build_token_set(tokens, unshared_weight):
        records = sorted((token % 4, token, sum_weights([token])) for token in tokens)
        return WeightedTokenSet(
            sum_weights(tokens) + unshared_weight, np.array(records, TOKEN_DTYPE)
        )

    token_sets = [build_token_set(*spec) for spec in set_specs]
    n_indexed = len(token_sets) // 2
    actual = {
        (i, j)
        for i, hits in SetTrie(token_sets[:n_indexed]).matches(token_sets, min_percent)
        for j in hits
    }
    assert actual == {
        (i, j)
        for i in range(n_indexed)
        for j in range(len(token_sets))
        if (100 + min_percent) * sum_weights(set_specs[i][0] & set_specs[j][0])
        >= min_percent * (token_sets[i].size + token_sets[j].size)
    }


def test_short_ids_are_unique_when_digest_prefixes_collide(spark):
    expected = {
        b"a" * 8 + b"x" * 8: b"x" * 8,
        b"a" * 8 + bytes(8): bytes(8),
        b"b" * 16: b"b" * 8,
    }
    sets_df = spark.createDataFrame([(set_id,) for set_id in expected], "set_id BINARY")
    short_ids = ShortIds.among(sets_df)
    assert {set_id: short_ids.of(set_id) for set_id in expected} == expected
    assert dict(sets_df.select("set_id", short_ids.column()).collect()) == expected
