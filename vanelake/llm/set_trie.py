"""A trie over ordered sets for batched set similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from vanelake.llm.batches import find_runs

# Probes are batched so that their cumulative weight table has at most this many cells.
_TABLE_CELLS = 4_000_000


class WeightedTokenSet(NamedTuple):
    """A set of ``size`` elements, with potentially shared ones as sorted ``TOKEN_DTYPE`` records."""

    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    """A trie node. The tokens on its incoming edge are stored as rank ranges ``[starts, stops)``."""

    starts: np.ndarray
    stops: np.ndarray
    smallest_size: int
    most_remaining: int
    members: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A compressed trie: common token prefixes share a path, and single-child chains form one edge."""

    def __init__(self, sets: Sequence[WeightedTokenSet]) -> None:
        records = np.concatenate([token_set.tokens for token_set in sets])
        self._tokens, first_indices, codes = np.unique(
            records["token"], return_index=True, return_inverse=True
        )
        self._ranks = np.argsort(
            np.argsort(records["frequency"][first_indices], kind="stable")
        )
        self._sizes = [token_set.size for token_set in sets]
        paths = np.split(
            self._ranks[codes],
            np.cumsum([len(token_set.tokens) for token_set in sets[:-1]]),
        )
        self._roots = self._build(sets, paths)

    def matches(
        self, probes: Sequence[WeightedTokenSet], threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching set's index and the indices of probes that meet the Jaccard threshold."""
        batch_size = max(1, _TABLE_CELLS // (len(self._tokens) + 1))
        for offset in range(0, len(probes), batch_size):
            for set_index, probe_indices in self._traverse(
                probes[offset : offset + batch_size], threshold_percent
            ):
                yield set_index, probe_indices + offset

    def _traverse(
        self, probes: Sequence[WeightedTokenSet], threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first, accumulating each probe's overlap once for all sets under a node.

        A subtree is pruned for a probe when an upper bound on their similarity is below the
        threshold. The bound uses the subtree's smallest set size and assumes a full match of the
        probe's remaining weight or the subtree's maximum remaining weight, whichever is smaller.
        """
        cumulative_weights = self._weights_below(probes)
        probe_sizes = np.array([probe.size for probe in probes])
        all_probes = np.arange(len(probes))
        stack = [
            (node, all_probes, np.zeros(len(probes), np.int64)) for node in self._roots
        ]
        while stack:
            node, candidates, overlap = stack.pop()
            overlap = (
                overlap
                + (
                    cumulative_weights[node.stops] - cumulative_weights[node.starts]
                ).sum(axis=0)[candidates]
            )
            remaining_weight = (
                cumulative_weights[-1] - cumulative_weights[node.stops[-1]]
            )[candidates]
            max_overlap = overlap + np.minimum(remaining_weight, node.most_remaining)
            can_match = meets_jaccard_threshold(
                max_overlap,
                probe_sizes[candidates] + node.smallest_size,
                threshold_percent,
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
            if not len(candidates):
                continue
            for set_index in node.members:
                probe_indices = candidates[
                    meets_jaccard_threshold(
                        overlap,
                        probe_sizes[candidates] + self._sizes[set_index],
                        threshold_percent,
                    )
                ]
                if len(probe_indices):
                    yield set_index, probe_indices
            stack.extend((child, candidates, overlap) for child in node.children)

    def _weights_below(self, probes: Sequence[WeightedTokenSet]) -> np.ndarray:
        """Return exclusive prefix sums of the probes' token weights, indexed by rank and probe."""
        records = np.concatenate([probe.tokens for probe in probes])
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe.tokens) for probe in probes]
        )
        codes = np.searchsorted(self._tokens[:-1], records["token"])
        in_trie = self._tokens[codes] == records["token"]
        weights = np.zeros((len(self._tokens) + 1, len(probes)), np.int32)
        weights[self._ranks[codes[in_trie]] + 1, probe_indices[in_trie]] = records[
            "weight"
        ][in_trie]
        return np.cumsum(weights, axis=0, out=weights)

    @staticmethod
    def _build(
        sets: Sequence[WeightedTokenSet], paths: list[np.ndarray]
    ) -> list[_Node]:
        """Build subtrees by splitting sorted paths where neighbours have the shortest common prefix."""
        order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        prefix_lengths = np.array(
            [
                _common_prefix_length(paths[a], paths[b])
                for a, b in zip(order, order[1:])
            ]
        )
        sizes = [sets[i].size for i in order]
        weights = [int(sets[i].tokens["weight"].sum()) for i in order]
        roots: list[_Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, start, stop, depth = stack.pop()
            split_points = [
                start,
                *(
                    np.flatnonzero(prefix_lengths[start : stop - 1] == depth)
                    + start
                    + 1
                ),
                stop,
            ]
            for low, high in zip(split_points, split_points[1:]):
                path = paths[order[low]]
                edge_end = int(prefix_lengths[low : high - 1].min(initial=len(path)))
                edge = path[depth:edge_end]
                starts, lengths = find_runs(edge - np.arange(len(edge)))
                prefix_weight = int(sets[order[low]].tokens["weight"][:edge_end].sum())
                bounds = min(sizes[low:high]), max(weights[low:high]) - prefix_weight
                node = _Node(edge[starts], edge[starts] + lengths, *bounds)
                node.members = [i for i in order[low:high] if len(paths[i]) == edge_end]
                siblings.append(node)
                if low + len(node.members) < high:
                    stack.append(
                        (node.children, low + len(node.members), high, edge_end)
                    )
        return roots


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Check whether two sets with this overlap and sum of sizes meet the Jaccard threshold."""
    return 100 * overlap >= threshold_percent * (size_sum - overlap)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.append(a[:min_length] != b[:min_length], True).argmax())
