"""Exact order statistics over many ranges of one list at once.

A wavelet matrix sorts the list by one bit of the values after another and
remembers, at each bit, how much weight with a zero bit lies before each
place. Any range's k-th smallest value then follows in one step per bit, for
all ranges together.
"""

from __future__ import annotations

import numpy as np


def range_kth(values: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray, kth: np.ndarray) -> np.ndarray:
    """For each range ``starts`` to ``ends`` (excluded) of ``values``, which
    count ``weights`` times each, the value at place ``kth`` (from 0) of the
    range in sorted order. ``kth`` must lie within the range's weight."""
    known, codes = np.unique(values, return_inverse=True)
    starts, ends, kth = starts.copy(), ends.copy(), kth.copy()
    found = np.zeros(len(kth), np.int64)
    for bit in reversed(range(int(len(known) - 1).bit_length())):
        ones = (codes >> bit) & 1
        zeros_before = np.concatenate([[0], np.cumsum(1 - ones)])
        weight_before = np.concatenate([[0], np.cumsum(weights * (1 - ones))])
        inside = weight_before[ends] - weight_before[starts]
        upper = kth >= inside
        kth = np.where(upper, kth - inside, kth)
        starts = np.where(upper, zeros_before[-1] + starts - zeros_before[starts], zeros_before[starts])
        ends = np.where(upper, zeros_before[-1] + ends - zeros_before[ends], zeros_before[ends])
        found |= upper.astype(np.int64) << bit
        order = np.argsort(ones, kind="stable")
        codes, weights = codes[order], weights[order]
    return known[found]
