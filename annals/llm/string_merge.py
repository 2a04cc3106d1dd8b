"""Front coding and LCP-aware k-way merge of sorted byte strings (Bingmann, Sanders and Schimek, 2020)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's longest common prefix (LCP) length with its predecessor, or 0 for the first."""
    lengths = np.array([len(string) for string in strings], np.int64)
    width = int(lengths.max(initial=0)) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return np.concatenate([[0], lcps])[: len(strings)]


def front_code(sorted_strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode sorted strings as their LCP lengths and remaining suffixes."""
    lcps = common_prefix_lengths(sorted_strings).tolist()
    return lcps, [
        string[lcp:] for string, lcp in zip(sorted_strings, lcps, strict=True)
    ]


def merge_front_coded(
    runs: Sequence[Iterable[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs, yielding (run index, LCP with the previous output, string) in sorted order.

    Each node of the loser tree stores the LCP length between its loser and the string that beat it.
    Of two strings that both sort after the previous output, the one with the longer LCP with it is
    smaller, so bytes are compared only when the LCPs are equal, and only past the common prefix.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    streams = [*map(iter, runs), *[iter(())] * (num_leaves - len(runs))]
    heads = [b""] * num_leaves
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def advance(run: int) -> tuple[int, int] | None:
        """Push a run's next string up the loser tree. An exhausted run has an LCP of -1 and always loses."""
        lcp, suffix = next(streams[run], (-1, b""))
        heads[run] = heads[run][:lcp] + suffix
        node = (num_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                head, other_head = heads[run], heads[other_run]
                end = min(len(head), len(other_head))
                diff_bits = int.from_bytes(head[lcp:end]) ^ int.from_bytes(
                    other_head[lcp:end]
                )
                loser_lcps[node] = mismatch_pos = (
                    end - (diff_bits.bit_length() + 7) // 8
                )
                if (
                    other_head[mismatch_pos : mismatch_pos + 1]
                    < head[mismatch_pos : mismatch_pos + 1]
                ):
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = [advance(run) for run in range(num_leaves)][-1]
    while lcp >= 0:
        yield winner, lcp, heads[winner]
        winner, lcp = advance(winner)
