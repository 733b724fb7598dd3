"""K-way merge of front-coded sorted runs of byte strings, using a loser tree.

A run stores each string as the length of its longest common prefix (LCP) with the previous string,
plus the remaining tail. The merge tracks these lengths. Most comparisons are decided by LCP alone,
the rest read only the bytes after the known prefix, and the output LCP array is a by-product
(Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from fieldtrail.llm.arrays import lengths_to_offsets

_EXHAUSTED = (-1, b"", -1)
"""Sentinel for an exhausted run. Its LCP is below any real string's, so it loses every comparison."""


def compute_lcp_array(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a padded byte matrix with the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def concat_row_slices(
    strings: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Concatenate the ``[start, end)`` slice of each row."""
    columns = np.arange(strings.shape[1], dtype=np.uint16)
    starts, ends = (bounds.astype(np.uint16)[:, None] for bounds in (starts, ends))
    return strings[(columns >= starts) & (columns < ends)].tobytes()


def merge_runs(
    run_sizes: Sequence[int], lcps: np.ndarray, lengths: np.ndarray, tails: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated sorted runs and return the strings' sort order and its LCP array."""
    tail_offsets = lengths_to_offsets(lengths - lcps).tolist()
    prefix_lengths = lcps.tolist()

    def decode_run(start: int, end: int) -> Iterator[tuple[int, bytes, int]]:
        string = b""
        for index in range(start, end):
            string = (
                string[: prefix_lengths[index]]
                + tails[tail_offsets[index] : tail_offsets[index + 1]]
            )
            yield prefix_lengths[index], string, index

    run_offsets = lengths_to_offsets(run_sizes).tolist()
    merged = list(
        _loser_tree_merge(list(map(decode_run, run_offsets, run_offsets[1:])))
    )
    order, merged_lcps = np.array(merged, np.int64).reshape(-1, 2).T
    return order, merged_lcps


def _loser_tree_merge(
    runs: list[Iterator[tuple[int, bytes, int]]],
) -> Iterator[tuple[int, int]]:
    """Yield each string's index in sorted order, along with its LCP with the previous string.

    Each node stores the losing run and the LCP of its string with the winner at that node. On the
    path from the last winner's leaf to the root, that winner is always the string just emitted.
    """
    num_runs = len(runs)
    strings = [b""] * num_runs
    indices = [-1] * num_runs
    # Seed each run with an empty string so that any initial tree is valid and replays populate it.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]
    winner, lcp = (winners[1], 0) if runs else (0, -1)

    while lcp >= 0:
        if indices[winner] >= 0:
            yield indices[winner], lcp
        lcp, strings[winner], indices[winner] = next(runs[winner], _EXHAUSTED)
        node = (num_runs + winner) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], lcp = lcp, loser_lcp
            elif loser_lcp == lcp >= 0:
                winner_tail = strings[winner][lcp:]
                loser_tail = strings[losers[node]][lcp:]
                loser_lcps[node] = lcp + _common_prefix_length(winner_tail, loser_tail)
                if loser_tail < winner_tail:
                    losers[node], winner = winner, losers[node]
            node >>= 1


def _common_prefix_length(first: bytes, second: bytes) -> int:
    if first[:1] != second[:1]:
        return 0
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8
