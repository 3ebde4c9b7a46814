"""Linking similar sets with a prefix tree."""

from __future__ import annotations

import numpy as np

from logtable.llm.arrays import ranges


class SetTrie:
    """Sorted sets of small whole numbers as a tree of their common beginnings.

    Nodes are stored level by level, the children of a node side by side. A node
    adds ``parts[part[n]:part[n] + length[n]]`` to the beginning that its parent
    stands for, which then has ``depth[n]`` members. ``least`` and ``most`` bound
    the sizes of the sets below, and ``end[n]`` is the set that is complete
    there, or -1.
    """

    def __init__(self, sets: list[np.ndarray], names: np.ndarray, percent: int):
        self.percent = percent
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        sets, names = [sets[i] for i in order], names[order]
        sizes = np.array([len(s) for s in sets])
        rows, parts, filled = [], [], 0
        level = [(0, len(sets), 0)]
        made = 1
        while level:
            below = []
            for low, high, begun in level:
                first, last = sets[low], sets[high - 1]
                shared = min(len(first), len(last))
                differ = np.flatnonzero(first[begun:shared] != last[begun:shared])
                depth = begun + int(differ[0]) if len(differ) else shared
                end = int(names[low]) if len(first) == depth else -1
                start = low + (end >= 0)
                heads = np.array([s[depth] for s in sets[start:high]])
                cuts = [start, *(start + 1 + np.flatnonzero(heads[1:] != heads[:-1])), high] if start < high else [start]
                parts.append(first[begun:depth])
                rows.append((filled, depth - begun, depth, sizes[low:high].min(), sizes[low:high].max(), end,
                             made, made + len(cuts) - 1))
                filled += depth - begun
                made += len(cuts) - 1
                below += [(int(a), int(b), depth) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            level = below
        self.parts = np.concatenate(parts)
        (self.part, self.length, self.depth, self.least, self.most, self.end, self.first,
         self.last) = np.array(rows, np.int64).T

    def similar(self, members: np.ndarray, width: int) -> np.ndarray:
        """Names of the sets whose intersection with ``members`` has enough of their union.

        All nodes of a level are looked at together, each with the overlap that
        its beginning has so far. Nodes whose sets can't overlap enough, however
        well their remaining members fit, are left with all below them. Sizes and
        the first members of a node mostly tell that, without a look at the rest.
        """
        size = len(members)
        has = np.zeros(width, bool)
        has[members] = True
        upto = np.cumsum(has)
        nodes, shared, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []

        def hits(nodes: np.ndarray, length: np.ndarray) -> np.ndarray:
            """How many of the first ``length`` members that each node adds are searched for."""
            total = np.concatenate([[0], np.cumsum(has[self.parts[ranges(self.part[nodes], self.part[nodes] + length)]])])
            return total[np.cumsum(length)] - total[np.cumsum(length) - length]

        while len(nodes):
            fits = (100 * self.most[nodes] >= self.percent * size) & (100 * size >= self.percent * self.least[nodes])
            nodes, shared = nodes[fits], shared[fits]
            # A similar set has at most this many members that are not searched for.
            most = self.most[nodes]
            spare = most - -(-self.percent * (size + most) // (100 + self.percent))
            some = np.minimum(self.length[nodes], 2 * spare + 2)
            missed = self.depth[nodes] - self.length[nodes] - shared + some - hits(nodes, some)
            nodes, shared = nodes[missed <= spare], shared[missed <= spare]
            length, depth = self.length[nodes], self.depth[nodes]
            shared = shared + hits(nodes, length)
            # Members of the searched set beyond the last one of the beginning.
            last = self.parts[np.maximum(self.part[nodes] + length - 1, 0)] if len(self.parts) else length
            left = np.where(length > 0, size - upto[last], size)
            needed = -(-self.percent * (size + np.maximum(self.least[nodes], depth)) // (100 + self.percent))
            open_ = shared + np.minimum(left, self.most[nodes] - depth) >= needed
            nodes, shared, depth = nodes[open_], shared[open_], depth[open_]
            ends = (self.end[nodes] >= 0) & (100 * shared >= self.percent * (size + depth - shared))
            found.append(self.end[nodes][ends])
            counts = self.last[nodes] - self.first[nodes]
            shared = np.repeat(shared, counts)
            nodes = ranges(self.first[nodes], self.last[nodes])
        return np.concatenate(found)


def links_between(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which any links connect.

    From each set reached so far, only sets not reached yet are searched, so a
    group of near copies takes a few searches, not one comparison a pair.
    """
    flat, dense = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(dense, np.cumsum([len(s) for s in sets])[:-1])
    # Equal sets are linked at once; the tree holds each set only once.
    same: dict[bytes, int] = {}
    links = [(first, i) for i, s in enumerate(sets) if (first := same.setdefault(s.tobytes(), i)) != i]
    waiting = np.ones(len(sets), bool)
    waiting[[i for _, i in links]] = False
    trie, held, left = None, 0, len(same)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start], left, reached = False, left - 1, [start]
        while reached and left:
            if trie is None or 2 * left < held:
                names, held = np.flatnonzero(waiting), left
                trie = SetTrie([sets[i] for i in names], names, percent)
            one = reached.pop()
            near = trie.similar(sets[one], len(flat))
            near = near[waiting[near]]
            waiting[near] = False
            left -= len(near)
            links += [(one, int(other)) for other in near]
            reached += near.tolist()
        if not left:
            break
    return links
