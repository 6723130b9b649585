"""Order-sensitive similarity of texts, by aligning the word runs they have in common."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from graphshard.llm.words import Words, mix, run_hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin (with a last end).

    A text of fewer words, but not none, has one run of all its words.  The hashes are labelled
    by occurrence: the second equal run of a text gets another hash than the first.
    """
    at = words.window_starts(size)
    ends = at + size
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        at, ends = np.concatenate([at, words.first[short]]), np.concatenate([ends, words.first[short + 1]])
        order = np.argsort(at, kind="stable")
        at, ends = at[order], ends[order]
    hashes = run_hashes(words.hashes(), at, ends)
    first = np.searchsorted(at, words.first)
    owner = np.repeat(np.arange(len(words.counts), dtype=np.uint64), np.diff(first))
    keys = hashes ^ mix(owner + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    place = np.arange(len(order))
    fresh = np.ones(len(order), bool)
    fresh[1:] = keys[order[1:]] != keys[order[:-1]]
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return mix(hashes + occurrence * np.uint64(0xD6E8FEB86659FD93)), first


def _longest_rising(values: np.ndarray) -> int:
    if (values[1:] > values[:-1]).all():
        return len(values)
    tails: list[int] = []
    for v in values.tolist():
        at = bisect_left(tails, v)
        if at == len(tails):
            tails.append(v)
        else:
            tails[at] = v
    return len(tails)


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The share of labelled runs that two texts have in common in the same order.

    It is common / (common + others), and 0 if under ``least``.  Runs are only aligned within a
    band around the diagonal: with a share of ``least``, no run can be shifted by more than the
    number of runs that may differ.
    """
    total = len(a) + len(b)
    needed = least / (1 + least) * total
    if not total or min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total - 2 * needed + 1
    at_a, at_b = at_a[near], at_b[near]
    if len(at_a) < needed - 1e-9:
        return 0.0
    common = _longest_rising(at_b[np.argsort(at_a)])
    share = common / (total - common)
    return share if share >= least else 0.0
