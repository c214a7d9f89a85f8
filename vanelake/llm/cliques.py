"""Identify large groups of linked sets without pairwise comparisons.

Comparing all members of a near-duplicate group takes quadratic time. However, two sets that each
contain most of the same *core* set must have a large overlap. This lower bound is the counterpart
of the upper bound used to prune the trie. Sets sufficiently similar to a core form a *clique* and
only need to be compared with sets outside it.

The choice of core affects performance, not correctness.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vanelake.llm.columns import store
from vanelake.llm.set_trie import WeightedTokenSet, meets_jaccard_threshold
from vanelake.llm.shingles import TOKEN_DTYPE, compute_min_hashes
from vanelake.operators.ranking import top_per_key

# Sentinel id for sets that do not belong to a clique.
NO_CLIQUE = 0

# Only the largest groups get a core, which bounds the broadcast. The others are compared in full.
_MAX_CORES = 1_000
_MAX_CORE_BYTES = 32 * 2**20

# The number of sets sampled per group to choose its core, and the MinHash signature length.
# A set is only checked against a core if it contains one of the core's signature tokens.
_CORE_SAMPLE_SIZE = 63
_MARKS = 8


class _Cores(NamedTuple):
    """Core sets, largest group first, each with a row of MinHash signature tokens in ``marks``."""

    marks: np.ndarray
    sets: list[WeightedTokenSet]
    percent: int
    all_linked: bool

    def clique_of(self, size: int, packed: bytes) -> int:
        """Return the 1-based index of the first sufficiently similar core, or ``NO_CLIQUE``."""
        tokens = np.frombuffer(packed, TOKEN_DTYPE)
        for core_index in np.flatnonzero(
            np.isin(self.marks, tokens["token"]).any(axis=1)
        ):
            core = self.sets[core_index]
            overlap = int(
                tokens["weight"][np.isin(tokens["token"], core.tokens["token"])].sum()
            )
            if self.all_linked:
                # This set's half of the worst-case bound, where no two sets lack the same tokens.
                is_member = meets_jaccard_threshold(
                    2 * overlap - core.size, 2 * size, self.percent
                )
            else:
                is_member = meets_jaccard_threshold(
                    overlap, size + core.size, self.percent
                )
            if is_member:
                return core_index + 1
        return NO_CLIQUE


def with_cliques(
    candidates: DataFrame, percent: int, min_load: int, all_linked: bool
) -> DataFrame:
    """Add a ``clique`` id to materialized sets, using cores from anchors above ``min_load``.

    If ``all_linked`` is true, every pair of sets in a clique is linked. Otherwise they only need to
    be linked to one common set, which suffices for connected components and admits looser groups.
    """
    rows = _choose_cores(candidates, min_load, all_linked)
    if not rows:
        return candidates.withColumn("clique", F.lit(NO_CLIQUE))
    sets = [
        WeightedTokenSet(row["size"], np.frombuffer(row.tokens, TOKEN_DTYPE))
        for row in rows
    ]
    signatures = np.array(
        [np.resize(compute_min_hashes(core.tokens, _MARKS), _MARKS) for core in sets]
    )
    sc = candidates.sparkSession.sparkContext
    broadcast_cores = sc.broadcast(_Cores(signatures, sets, percent, all_linked))

    @F.arrow_udf("int")
    def assign_clique(sizes: pa.Array, tokens: pa.Array) -> pa.Array:
        clique_ids = map(
            broadcast_cores.value.clique_of, sizes.to_pylist(), tokens.to_pylist()
        )
        return pa.array(clique_ids, pa.int32())

    return store(candidates.withColumn("clique", assign_clique("size", "tokens")))


def get_clique_links(sets: DataFrame) -> DataFrame:
    """Return each clique member with its clique's ``root`` and its ``n_links`` to other members."""
    members = sets.filter(F.col("clique") != NO_CLIQUE)
    agg_exprs = F.min("set_id").alias("root"), F.sum("copies").alias("n")
    cliques = members.groupBy("clique").agg(*agg_exprs)
    n_links = (F.col("n") - F.col("copies")).alias("n_links")
    return members.join(F.broadcast(cliques), "clique").select(
        "set_id", "root", n_links
    )


def _choose_cores(candidates: DataFrame, min_load: int, all_linked: bool) -> list[Row]:
    def compute_core(sample: pa.Table) -> pa.Table:
        """Return the majority tokens if ``all_linked``, else the sampled set closest to them."""
        token_sets = [
            np.frombuffer(packed, TOKEN_DTYPE)
            for packed in sample["tokens"].to_pylist()
        ]
        tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
        majority = tokens[2 * counts > len(token_sets)]
        if all_linked:
            core = {
                "size": [int(majority["weight"].sum())],
                "tokens": [majority.tobytes()],
            }
            return pa.table(sample.slice(0, 1).to_pydict() | core)
        overlaps = [
            int(s["weight"][np.isin(s["token"], majority["token"])].sum())
            for s in token_sets
        ]
        return sample.slice(
            np.argmax(2 * np.array(overlaps) - sample["size"].to_numpy()), 1
        )

    load_order = [F.desc("anchor_load"), "anchor"]
    loads = candidates.groupBy("anchor").agg(F.sum("load").alias("anchor_load"))
    top_anchors = (
        loads.filter(F.col("anchor_load") > min_load)
        .orderBy(load_order)
        .limit(_MAX_CORES)
    )
    members = candidates.join(F.broadcast(top_anchors), "anchor")
    samples = top_per_key(
        members, ["anchor"], [F.asc("set_id")], _CORE_SAMPLE_SIZE, "turn"
    )
    samples = samples.select("anchor", "anchor_load", "size", "tokens")
    cores = samples.groupBy("anchor").applyInArrow(compute_core, samples.schema)
    running_bytes = F.sum(F.length("tokens")).over(Window.orderBy(load_order))
    selected = cores.withColumn("bytes", running_bytes).filter(
        F.col("bytes") <= _MAX_CORE_BYTES
    )
    return selected.orderBy(load_order).collect()
