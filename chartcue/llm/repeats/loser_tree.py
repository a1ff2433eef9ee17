"""K-way merge of front-coded sorted runs using an LCP-aware loser tree.

See Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017). Each node stores the
loser of its comparison and the length of its longest common prefix (LCP) with the winner. Once a
winner is emitted, its successor and all losers on its path therefore have LCPs relative to the same
string. Of any two, the one with the longer LCP sorts first, so no string comparison is needed.
Bytes are compared only when the LCPs tie, and only past the known prefix.
"""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = (b"", -1)

# The strings of a sorted run, each paired with the length of its LCP with the previous string.
Run = Iterator[tuple[bytes, int]]


def decode_front_coded(lcps: Iterable[int], sizes: Iterable[int], tails: bytes) -> Run:
    """Decode a front-coded run, where `tails` holds each string's bytes after its shared prefix."""
    string, start = b"", 0
    for lcp, size in zip(lcps, sizes):
        end = start + size - lcp
        string = string[:lcp] + tails[start:end]
        start = end
        yield string, lcp


def _compare_from(known: int, ours: bytes, theirs: bytes) -> tuple[int, bool]:
    """Return the LCP length of two strings and whether `theirs` is strictly smaller."""
    end = min(len(ours), len(theirs))
    our_tail = int.from_bytes(ours[known:end])
    their_tail = int.from_bytes(theirs[known:end])
    if our_tail == their_tail:
        return end, end < len(ours)
    return (
        end - (((our_tail ^ their_tail).bit_length() + 7) >> 3),
        their_tail < our_tail,
    )


def merge_runs(runs: Sequence[Run]) -> tuple[list[int], list[int]]:
    """Merge sorted runs and return each string's source run index and LCP, in sorted order."""
    num_runs = len(runs)
    heads = [next(run)[0] for run in runs]
    losers = [0] * num_runs
    loser_lcps = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        loser_lcps[node], right_wins = _compare_from(0, heads[left], heads[right])
        winners[node], losers[node] = (right, left) if right_wins else (left, right)

    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]
    run_indices, lcps = [], []
    winner, lcp = winners[1], 0
    while lcp >= 0:
        run_indices.append(winner)
        lcps.append(lcp)
        heads[winner], lcp = next(runs[winner], _EXHAUSTED)
        for node in paths[winner]:
            opponent_lcp = loser_lcps[node]
            if opponent_lcp > lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], lcp = lcp, opponent_lcp
            elif opponent_lcp == lcp >= 0:
                opponent = losers[node]
                loser_lcps[node], opponent_wins = _compare_from(
                    lcp, heads[winner], heads[opponent]
                )
                if opponent_wins:
                    losers[node], winner = winner, opponent
    return run_indices, lcps
