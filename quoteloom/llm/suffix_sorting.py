"""Deep-shallow suffix sorting, vectorized across all buckets of a block.

The method is from Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm" (2004): multikey quicksort orders suffixes by their first few bytes, and each group that
is still tied is then sorted with a blind trie, which skips common prefixes.
"""

import numpy as np

from quoteloom.llm.arrays import changes, sliding_uint64
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

SHALLOW_DEPTH = 16
_NO_DIFFERENCE = np.iinfo(np.int64).max


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by bucket, then by their first ``depth`` bytes.

    Returns the suffix array and a mask of the entries whose sort key differs from the previous one.
    """
    prefixes = _PrefixReader(data, depth)
    bucket_order = np.argsort(buckets)
    suffixes = starts[bucket_order]
    is_group_start = changes(buckets[bucket_order])
    _multikey_quicksort(prefixes, suffixes, is_group_start, min(shallow_depth, depth))

    tied = np.flatnonzero(_non_singleton_mask(is_group_start))
    group_ids = np.cumsum(is_group_start[tied]) - 1
    group_starts = np.flatnonzero(is_group_start[tied])
    ranks = (
        group_starts[group_ids]
        + _BlindTries(prefixes, suffixes[tied], group_ids, group_starts).ranks()
    )
    order = np.argsort(ranks, kind="stable")
    suffixes[tied], is_group_start[tied] = suffixes[tied][order], changes(ranks[order])
    return suffixes, is_group_start


class _PrefixReader:
    """Reads the first ``depth`` bytes of suffixes, eight bytes at a time."""

    def __init__(self, data: np.ndarray, depth: int):
        self.depth = depth
        self._ahead = sliding_uint64(data, depth)

    def key(self, suffixes: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        excess_bits = (8 * np.maximum(offset + 8 - self.depth, 0)).astype(np.uint64)
        return self._ahead[suffixes + offset] >> excess_bits << excess_bits

    def bit(self, suffixes: np.ndarray, index: np.ndarray) -> np.ndarray:
        shift = (63 - index % 8).astype(np.uint64)
        return (self._ahead[suffixes + index // 8] >> shift & np.uint64(1)).astype(
            np.int64
        )

    def first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first differing bit per suffix pair, or ``_NO_DIFFERENCE``."""
        diff_bits = np.full(len(left), _NO_DIFFERENCE)
        tied = np.arange(len(left))
        for offset in range(0, self.depth, 8):
            xor = self.key(left[tied], offset) ^ self.key(right[tied], offset)
            low_mask = xor[xor != 0]
            for shift in (1, 2, 4, 8, 16, 32):
                low_mask |= low_mask >> np.uint64(shift)
            diff_bits[tied[xor != 0]] = 8 * offset + np.bitwise_count(~low_mask).astype(
                np.int64
            )
            tied = tied[xor == 0]
        return diff_bits


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries in groups with two or more members."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _multikey_quicksort(
    prefixes: _PrefixReader,
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
) -> None:
    """Partition all groups in place until the members of each share a ``depth``-byte prefix.

    Each pass partitions every group into keys less than, equal to and greater than its pivot. The
    equal partition advances to its next key, and the other two get a new pivot for the same key.
    """
    active = np.flatnonzero(_non_singleton_mask(is_group_start))
    matched_bytes = np.zeros(len(active), np.int64)
    rng = np.random.default_rng(0)
    while len(active):
        keys = prefixes.key(suffixes[active], matched_bytes)
        group_ids = np.cumsum(is_group_start[active]) - 1
        group_starts = np.flatnonzero(is_group_start[active])
        pivot = keys[
            rng.integers(group_starts, np.append(group_starts[1:], len(active)))
        ][group_ids]
        partitions = 3 * group_ids + (keys >= pivot) + (keys > pivot)
        order = np.argsort(partitions, kind="stable")
        suffixes[active], is_group_start[active] = suffixes[active][order], changes(
            partitions[order]
        )
        matched_bytes += 8 * (keys == pivot)[order]
        still_active = _non_singleton_mask(is_group_start[active]) & (
            matched_bytes < depth
        )
        active = active[still_active]
        matched_bytes = matched_bytes[still_active]


class _BlindTries:
    """One binary blind trie per group. Each internal node stores only its branching bit index.

    Inserting suffix ``i`` adds leaf ``i`` and node ``i``. ``links`` holds the two children of each
    node, followed by the root of each trie; a link to leaf ``i`` is stored as ``~i``.
    """

    def __init__(
        self,
        prefixes: _PrefixReader,
        suffixes: np.ndarray,
        group_ids: np.ndarray,
        group_starts: np.ndarray,
    ):
        self.prefixes, self.suffixes = prefixes, suffixes
        self.roots = 2 * len(suffixes) + group_ids
        self.links = np.concatenate(
            [np.zeros(2 * len(suffixes), np.int64), ~group_starts]
        )
        self.parting_bit = np.zeros(len(suffixes), np.int64)
        # Random insertion order keeps the number of rounds low even if the input is already sorted.
        pending = np.random.default_rng(0).permutation(
            np.flatnonzero(~changes(group_ids))
        )
        while len(pending):
            pending = self._insert(pending)

    def _descend(self, members: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the link slot where each suffix reaches a leaf or a node at or past ``stop_bit``."""
        slots = self.roots[members]
        active = np.arange(len(members))
        while len(active):
            nodes = self.links[slots[active]]
            should_descend = (nodes >= 0) & (self.parting_bit[nodes] < stop_bit[active])
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * nodes + self._side(members[active], nodes)
        return slots

    def _side(self, members: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return self.prefixes.bit(self.suffixes[members], self.parting_bit[nodes])

    def _insert(self, members: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per link and return the suffixes still pending.

        Each suffix descends to a leaf by testing only branching bits, and one comparison with that
        leaf finds where it diverges from the trie. Suffixes equal to an existing leaf are skipped.
        """
        leaves = ~self.links[
            self._descend(members, np.full(len(members), _NO_DIFFERENCE))
        ]
        diff_bits = self.prefixes.first_difference(
            self.suffixes[members], self.suffixes[leaves]
        )
        members = members[diff_bits != _NO_DIFFERENCE]
        diff_bits = diff_bits[diff_bits != _NO_DIFFERENCE]
        slots, selected = np.unique(
            self._descend(members, diff_bits), return_index=True
        )
        new_nodes = members[selected]
        self.parting_bit[new_nodes] = diff_bits[selected]
        side = self._side(new_nodes, new_nodes)
        self.links[2 * new_nodes + side], self.links[2 * new_nodes + 1 - side] = (
            ~new_nodes,
            self.links[slots],
        )
        self.links[slots] = new_nodes
        return np.delete(members, selected)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank: the number of smaller suffixes in its group."""
        ranks = np.zeros(len(self.suffixes), np.int64)
        members = np.arange(len(self.suffixes))
        nodes = self.links[self.roots]
        while len(members := members[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            side = self._side(members, nodes)
            ranks[members] += (
                side * np.bincount(nodes[side == 0], minlength=len(ranks))[nodes]
            )
            nodes = self.links[2 * nodes + side]
        return ranks
