"""Suffix order of integer sequences, by prefix multiplication."""

from __future__ import annotations

import numpy as np


def window_ranks(tokens: np.ndarray, length: int) -> np.ndarray:
    """For every start of a run of ``length`` tokens, the rank of that run among all runs.

    This is the suffix array's order cut off at ``length`` tokens: equal ranks
    mean equal runs.  Each turn puts longer runs in order, made of as many ranked ones
    as fit into one 64-bit number; the last of them may overlap the one before.
    """
    # Bytes are small enough to serve as their own ranks.
    ranks = (tokens if tokens.dtype == np.uint8 else np.unique(tokens, return_inverse=True)[1]).astype(np.int64)
    done = 1
    while done < length and len(ranks):
        base = int(ranks.max()) + 1
        joined, reach, size = ranks, done, base
        while reach < length and size * base < 1 << 63:
            reach = min(reach + done, length)
            later = ranks[reach - done:]
            joined = joined[: len(later)] * base + later
            size *= base
        ranks = np.unique(joined, return_inverse=True)[1].astype(np.int64)
        done = reach
    return ranks
