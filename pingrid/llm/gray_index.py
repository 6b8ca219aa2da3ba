"""A hierarchical index for finding 64-bit fingerprints within a small Hamming distance of a query.

Fingerprints that are adjacent in Gray code order differ in few bits, so a contiguous range has many
bits in common. Each tree node covers one such range and stores only the common bits that no
ancestor already stores. A search accumulates the Hamming distance as it descends, tests each bit
once, and prunes a subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

FANOUT = 4

# Maximum number of (query, node) pairs processed per batch.
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """A search tree over unsigned fingerprints. ``levels`` holds (patterns, masks), root first."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._order = np.argsort(gray_rank(fingerprints), kind="stable")
        and_bits = or_bits = fingerprints[self._order]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(and_bits) > 1:
            patterns = and_bits
            common_mask = ~(and_bits ^ or_bits)
            offsets = np.arange(0, len(and_bits), FANOUT)
            and_bits = np.bitwise_and.reduceat(and_bits, offsets)
            or_bits = np.bitwise_or.reduceat(or_bits, offsets)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, FANOUT)[: len(patterns)]
            self.levels.insert(0, (patterns, common_mask & parent_diff_mask))
        self.levels.insert(0, (and_bits, ~(and_bits ^ or_bits)))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) within ``max_distance`` bits.

        Pairs that differ in any bit of ``exact_match_mask`` are excluded.
        """
        zeros = np.zeros(len(queries), np.intp)
        stack = [(0, np.arange(len(queries)), zeros, zeros)] if len(self._order) else []
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (depth, *(column[_MAX_FRONTIER_SIZE:] for column in frontier))
                )
            query_idx, node_idx, distance = (
                column[:_MAX_FRONTIER_SIZE] for column in frontier
            )
            patterns, masks = self.levels[depth]
            diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                diff_bits & np.uint64(exact_match_mask) == 0
            )
            query_idx = query_idx[is_match]
            node_idx = node_idx[is_match]
            distance = distance[is_match]
            if depth + 1 == len(self.levels):
                yield query_idx, self._order[node_idx]
            elif len(query_idx):
                children = (node_idx[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                valid_idx = np.flatnonzero(children < len(self.levels[depth + 1][0]))
                parent_idx = valid_idx // FANOUT
                stack.append(
                    (
                        depth + 1,
                        query_idx[parent_idx],
                        children[valid_idx],
                        distance[parent_idx],
                    )
                )
