"""Suffix arrays of bytes by difference cover, and repeats found with them."""

from __future__ import annotations

import numpy as np

from logtable.llm.arrays import eight_bytes


def names_of(columns: list[np.ndarray]) -> np.ndarray:
    """A number for each row of the columns; numbers are in the order of the rows."""
    rank = columns[0]
    for column in columns[1:]:
        _, rank = np.unique(rank.astype(np.int64) * (int(column.max(initial=0)) + 1) + column, return_inverse=True)
    return rank


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` or more ``symbols`` (from 1) that follow them.

    Of three positions in a row, the second and third are sampled. Sampled
    positions are sorted by the three symbols there, which gives each a name.
    If names repeat, the sequence of names is sorted the same way. The other
    positions are sorted by their symbol and the sampled position after it, and
    both lists are merged. Suffixes equal over ``depth`` symbols may come in any
    order among themselves.
    """
    n = len(symbols)
    if n < 3:
        padded = np.append(symbols, [0, 0, 0]).astype(np.int64)
        return np.lexsort((padded[2:n + 2], padded[1:n + 1], padded[:n]))
    s = np.concatenate([symbols, np.zeros(5, np.int64)]).astype(np.int64)
    # One position more than there are symbols keeps the two halves of the names apart.
    ones, twos = np.arange(1, n + 2, 3), np.arange(2, n + 2, 3)
    sampled = np.concatenate([ones, twos])
    names = names_of([s[sampled], s[sampled + 1], s[sampled + 2]])
    if depth > 3 and names.max() + 1 < len(sampled):
        order = suffix_order(names + 1, -(-depth // 3))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        # Suffixes that were equal as far as compared share a rank only where their names do.
        names = rank
    rank = np.zeros(n + 5, np.int64)
    rank[sampled] = names + 1
    ones, twos, rest = ones[ones < n], twos[twos < n], np.arange(0, n, 3)
    top = int(rank.max()) + 1
    pair = names_of([s[:-1], s[1:]])
    after_one = s[:n] * top + rank[1:n + 1]
    after_two = pair[:n] * top + rank[2:n + 2]
    sampled = np.concatenate([ones, twos])
    sampled = sampled[np.argsort(rank[sampled], kind="stable")]
    rest = rest[np.argsort(after_one[rest], kind="stable")]
    # A position comes after all of the other list that are less: compare with each kind of sampled position.
    before = (np.searchsorted(np.sort(after_one[ones]), after_one[rest])
              + np.searchsorted(np.sort(after_two[twos]), after_two[rest]))
    out = np.empty(n, np.int64)
    place = np.arange(len(rest)) + np.maximum.accumulate(before)
    out[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    out[free] = sampled
    return out


def earlier_elsewhere(data: np.ndarray, starts: np.ndarray, age: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` bytes at each start are also those at a start of less ``age``."""
    if not len(starts):
        return np.zeros(0, bool)
    number = np.full(len(data), -1)
    number[starts] = np.arange(len(starts))
    order = number[suffix_order(data.astype(np.int64) + 1, size)]
    order = order[order >= 0]
    eight, left, right = eight_bytes(data), starts[order[:-1]], starts[order[1:]]
    same = np.arange(len(left))
    for k in [*range(0, size - 7, 8), size - 8]:
        same = same[eight[left[same] + k] == eight[right[same] + k]]
    new = np.ones(len(order), bool)
    new[same + 1] = False
    oldest = np.minimum.reduceat(age[order], np.flatnonzero(new))
    out = np.empty(len(order), bool)
    out[order] = age[order] > oldest[np.cumsum(new) - 1]
    return out
