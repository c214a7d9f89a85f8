"""Near-duplicate detection using an exact, trie-based Jaccard join of word n-gram sets.

1. Identical shingle sets are deduplicated into one set with a copy count.
2. Sets with too few shared shingles are pruned. For most, checking a third of them is enough.
3. The rest are reduced to their shared tokens and partitioned into bounded *blocks* of similar sets.
4. Prefix filtering finds candidate block pairs, as similar sets share one of their rarest tokens.
   Pairs within a clique, a large group whose links follow from a similarity bound, are skipped.
5. Each task indexes one block in a trie and probes it with its candidate blocks. It emits link
   counts and a spanning forest, never the individual pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanelake.functions.columns import quoted_column
from vanelake.llm.cliques import NO_CLIQUE, get_clique_links, with_cliques
from vanelake.llm.columns import (
    document_id,
    document_key,
    store,
    text_or_empty,
    unique_column_name,
)
from vanelake.llm.set_trie import SetTrie, WeightedTokenSet
from vanelake.llm.shingles import (
    TOKEN_DTYPE,
    ShortIds,
    summarize_shingle_sets,
    compute_min_hashes,
    count_shared_prefilter_shingles,
    shared_tokens,
)
from vanelake.llm.skew import HotHashes, salted_join
from vanelake.operators.components import connected_components, with_component
from vanelake.session import get_shuffle_partitions
from vanelake.shipping import ship_package

# Fixed per-set overhead, in tokens, added when estimating a block's load.
_SET_OVERHEAD = 256


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_load: int = 500_000,
    hot_count: int = 20_000,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component, including its own) and ``n_links`` (the number of other rows linked to it).

    Shingles are compared by 64-bit hash, and no candidate is ever dropped. ``block_load`` (tokens
    per trie) and ``hot_count`` (the set count at which a hot shingle is spread across tasks) only
    affect performance. Cost is linear for groups of exact or very close duplicates. Counting links
    in groups where only some pairs meet the threshold is quadratic, but task size stays bounded.

    A text that is null or has no words has no shingles or links. Duplicate rows are linked to each
    other. Rows with a null id are included, and their component is null if no linked row has an id.
    Other columns are ignored.
    """
    groups = _compute_groups(
        docs, shingle_words, min_percent, block_load, hot_count, count_links=True
    )
    return groups.select(
        document_id(F.col("doc")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        document_id(F.col("leader")).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_load: int = 500_000,
    hot_count: int = 20_000,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``group_near_duplicates`` group.

    Ties on id and text are broken by the other columns. A row with a null id is kept only if no row
    in its group has an id. Links are not counted, so cost is linear in a text's near-duplicates.
    """
    groups = _compute_groups(
        docs, shingle_words, min_percent, block_load, hot_count, count_links=False
    )
    key_col = unique_column_name(docs, "_doc")
    rank_col = unique_column_name(docs, "_turn")
    leaders = groups.filter(F.col("doc") == F.col("leader")).select(
        F.col("doc").alias(key_col)
    )
    tiebreaker = F.struct(
        *(quoted_column(name) for name in docs.columns if name != "text")
    )
    dedup_window = Window.partitionBy(key_col).orderBy(F.to_json(tiebreaker))
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(leaders.distinct(), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _compute_groups(
    docs: DataFrame,
    width: int,
    percent: int,
    block_load: int,
    hot_count: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``doc`` key, set ``size``, group ``leader`` and optionally ``n_links``."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    ship_package(docs.sparkSession)
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    summaries = store(summarize_shingle_sets(texts, width, percent))
    non_empty_docs = summaries.filter(F.col("size") > 0)
    sets = store(
        non_empty_docs.groupBy("set_id", "size", "n_screened", "tally").agg(
            F.count("*").alias("copies"), _min_document_key("doc").alias("leader")
        )
    )
    short_ids = ShortIds.among(sets)
    hot_hashes = HotHashes.gather(sets, hot_count)
    shared_counts = count_shared_prefilter_shingles(
        texts,
        width,
        percent,
        short_ids,
        hot_hashes,
        _sum_over_copies(sets, "n_screened"),
    )
    filtered = store(
        _prefilter_sets(
            shared_counts, sets.withColumn("short_id", short_ids.column()), percent
        )
    )
    # Only sets that pass the prefilter can be linked, so only shingles shared among them matter.
    filtered_texts = texts.join(
        filtered.select(F.col("leader").alias("doc")), "doc", "left_semi"
    )
    shared = store(
        shared_tokens(
            filtered_texts,
            width,
            short_ids,
            hot_hashes,
            _sum_over_copies(filtered, "size"),
        )
    )
    candidates = store(_select_candidates(shared, filtered, percent))
    blocks = _assign_blocks(
        with_cliques(candidates, percent, block_load, count_links), block_load
    )
    tile_links = _probe_tiles(blocks, _tiles(blocks, percent, block_load), percent)
    links = store(tile_links.unionByName(get_clique_links(blocks)))

    labels = connected_components(links.select("set_id", "root").toDF("a", "b"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labelled = with_component(
        sets.select("set_id", "copies", "leader"), "set_id", labels
    )
    labelled = store(labelled.join(link_counts, "set_id", "left"))
    leaders = labelled.groupBy("component").agg(
        _min_document_key("leader").alias("leader"), F.count("*").alias("n_sets")
    )
    with_leaders = salted_join(
        labelled.drop("leader"), store(leaders), "component", "n_sets", "set_id"
    )
    n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    set_results = store(with_leaders.select("set_id", "copies", "leader", n_links))
    doc_results = salted_join(non_empty_docs, set_results, "set_id", "copies", "doc")
    empty_docs = summaries.filter(F.col("size") == 0).withColumns(
        {"leader": F.col("doc"), "n_links": F.lit(0)}
    )
    columns = ["doc", "size", "leader", "n_links"]
    groups = doc_results.select(columns).unionByName(empty_docs.select(columns))
    return groups if count_links else groups.drop("n_links")


def _min_document_key(key: str) -> Column:
    return F.min(F.struct(document_id(F.col(key)).isNull(), key))[key]


def _sum_over_copies(sets: DataFrame, count: str) -> int:
    """Sum the column named by ``count``, weighted by each set's number of copies."""
    return sets.agg(F.sum(F.col(count) * F.col("copies"))).first()[0] or 0


def _prefilter_sets(
    shared_counts: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep sets that could meet the threshold if all shingles outside the prefilter were shared."""
    n_unshared = F.col("n_screened") - F.zeroifnull("n_shared")
    return (
        sets.join(shared_counts, "short_id", "left")
        .filter(100 * (F.col("size") - n_unshared) >= percent * F.col("size"))
        .select("set_id", "short_id", "size", "copies", "leader")
    )


def _select_candidates(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return sets with enough shared shingles, with ordered ``tokens``, ``prefix`` and ``anchor``.

    A set containing none of another set's prefix tokens cannot meet the threshold with it. The
    anchor is a weighted MinHash, which is usually the same for similar sets.
    """

    def add_blocking_fields(row: dict) -> dict:
        tokens = np.frombuffer(row["tokens"], TOKEN_DTYPE)
        suffix_weights = np.cumsum(tokens["weight"][::-1], dtype=np.int64)[::-1]
        return row | {
            "prefix": tokens["token"][
                100 * suffix_weights >= percent * row["size"]
            ].view(np.int64),
            "anchor": compute_min_hashes(tokens, 1).view(np.int64)[0],
            "load": len(tokens) + _SET_OVERHEAD,
        }

    def enrich_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(add_blocking_fields, batch.to_pylist()))
            )

    schema = """
        set_id BINARY, size BIGINT, copies BIGINT, tokens BINARY, prefix ARRAY<BIGINT>,
        anchor BIGINT, load BIGINT
    """
    return (
        shared.join(sets, "short_id")
        .filter(100 * F.col("n_shared") >= percent * F.col("size"))
        .select("set_id", "size", "copies", "tokens")
        .mapInArrow(enrich_batches, schema)
    )


def _assign_blocks(candidates: DataFrame, block_load: int) -> DataFrame:
    """Assign each set a ``block`` by clique, or else by anchor, splitting oversized groups."""
    in_clique = F.col("clique") != NO_CLIQUE
    anchor = F.when(in_clique, F.col("clique")).otherwise(F.col("anchor"))
    candidates = candidates.withColumn("anchor", anchor)
    anchors = store(
        candidates.groupBy("anchor").agg(F.sum("load").alias("anchor_load"))
    )
    n_blocks = F.ceil(F.col("anchor_load") / block_load)
    with_blocks = salted_join(
        candidates, anchors, "anchor", "anchor_load", "set_id"
    ).withColumns(
        {
            "block": F.xxhash64("anchor", F.pmod(F.xxhash64("set_id"), n_blocks)),
            "load": F.ceil(F.col("anchor_load") / n_blocks),
        }
    )
    return store(with_blocks.drop("anchor", "anchor_load"))


def _tiles(blocks: DataFrame, percent: int, block_load: int) -> DataFrame:
    """Return the build block (``is_tree``) and probe blocks (``is_probe``) of each ``tile``.

    The larger block of a candidate pair is the build side. The smaller ones are batched as probes.
    """
    prefixes = (
        blocks.select(
            "clique", "block", "load", "size", F.explode("prefix").alias("token")
        )
        .groupBy("token", "clique", "block", "load")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.count("*").alias("n"),
        )
    )
    # Pair cliques before their blocks, so that block pairs within a clique are never generated.
    probe_prefixes = prefixes.withColumnRenamed("clique", "other")
    block_pairs = (
        prefixes.join(probe_prefixes.select("token", "other").distinct(), "token")
        .filter((F.col("other") != F.col("clique")) | (F.col("other") == NO_CLIQUE))
        .alias("home")
        .join(probe_prefixes.alias("guest"), ["token", "other"])
        .filter("(guest.load, guest.block) <= (home.load, home.block)")
        .filter("guest.block != home.block OR home.n > 1")
        .filter(100 * F.col("guest.most") >= percent * F.col("home.least"))
        .filter(100 * F.col("home.most") >= percent * F.col("guest.least"))
        .select(F.col("home.block").alias("home"), "guest.block", "guest.load")
        .distinct()
    )
    running_load = F.sum("load").over(Window.partitionBy("home").orderBy("block"))
    tile = F.struct("home", F.floor(running_load / block_load).alias("number"))
    join_sides = F.array(
        F.struct(F.col("home").alias("block"), F.lit(True).alias("is_tree")),
        F.struct("block", F.lit(False).alias("is_tree")),
    )
    return store(
        block_pairs.withColumn("tile", tile)
        .select("tile", F.inline(join_sides))
        .groupBy("tile", "block")
        .agg(
            F.max("is_tree").alias("is_tree"),
            F.max(~F.col("is_tree")).alias("is_probe"),
        )
    )


def _probe_tiles(blocks: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Return ``n_links`` and a tile-local component ``root`` for each linked set in each tile."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if rows := [
                row
                for tile in batch["sets"]
                for row in _join_tile(tile.as_py(), percent)
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    member = F.struct("set_id", "size", "copies", "tokens", "is_tree", "is_probe")
    return (
        blocks.join(tiles, "block")
        .repartition(get_shuffle_partitions(blocks.sparkSession), "tile")
        .groupBy("tile")
        .agg(F.collect_list(member).alias("sets"))
        .mapInArrow(probe, "set_id BINARY, root BINARY, n_links BIGINT")
    )


def _join_tile(rows: list[dict], percent: int) -> Iterator[dict]:
    sets = [
        WeightedTokenSet(row["size"], np.frombuffer(row["tokens"], TOKEN_DTYPE))
        for row in rows
    ]
    copies, is_tree, is_probe = (
        np.array([row[name] for row in rows])
        for name in ("copies", "is_tree", "is_probe")
    )
    build_indices = np.flatnonzero(is_tree)
    probe_indices = np.flatnonzero(is_probe)
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    trie = SetTrie([sets[i] for i in build_indices])
    for position, hits in trie.matches([sets[i] for i in probe_indices], percent):
        build_index = build_indices[position]
        matches = probe_indices[hits]
        # Two build-side sets match in both directions, so count each such pair only once.
        matches = matches[~is_tree[matches] | (matches > build_index)]
        n_links[build_index] += copies[matches].sum()
        n_links[matches] += copies[build_index]
        merge_mask = np.zeros(len(rows), bool)
        merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = roots[build_index]
    for i in np.flatnonzero(n_links):
        yield {
            "set_id": rows[i]["set_id"],
            "root": rows[roots[i]]["set_id"],
            "n_links": n_links[i],
        }
