"""Suffix trees over whole numbers, built by Ukkonen's algorithm."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Common prefixes of the suffixes of ``codes``, which are numbers from 1 on.

    The tree is built for ``codes`` and an end mark of 0, so every suffix has a leaf. An Euler
    tour visits children in order of their first code. Between two leaves that follow each other
    it turns at their lowest common ancestor; ``turns`` holds the depths there. The ancestor of
    any two leaves is the least deep turn between them, which a table of minima over ranges of
    1, 2, 4, ... turns gives in constant time.
    """

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        text = np.append(codes, 0)
        start, end, children, width = _ukkonen(text.tolist())
        leaves, turns = _euler_tour(np.array(start), np.array(end), children, width, len(text))
        self.rank = np.empty(len(text), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.minima = [turns]
        span = 1
        while 2 * span <= len(turns):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes from ``a`` on and from ``b`` on, pair by
        pair. The two of a pair must differ."""
        low, high = self.rank[a], self.rank[b]
        low, high = np.minimum(low, high), np.maximum(low, high)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out


def _ukkonen(text: list[int]) -> tuple[list[int], list[int], dict[int, int], int]:
    """First and last position of each node's edge, and children by node and first code.

    Node 0 is the root. A child's key is ``node * width + code``.
    """
    size, width = len(text), max(text) + 1
    start, end, link, children = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for at, code in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + text[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(at)
                end.append(size)
                link.append(0)
                inner = node
            else:
                first = start[child]
                span = min(end[child], at + 1) - first
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if text[first + length] == code:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(start)
                start += first, at
                end += first + length, size
                link += 0, 0
                children[key] = inner
                children[inner * width + code] = inner + 1
                children[inner * width + text[first + length]] = child
                start[child] = first + length
            if unlinked:
                link[unlinked] = inner
            unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return start, end, children, width


def _euler_tour(start: np.ndarray, end: np.ndarray, children: dict[int, int], width: int,
                size: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of the tour, and how deep it turns between each two of them."""
    keys = np.fromiter(children.keys(), dtype=np.int64, count=len(children))
    nodes = np.fromiter(children.values(), dtype=np.int64, count=len(children))
    # Largest code first, as a stack takes the last one off first.
    order = np.argsort(-keys)
    parents, nodes = keys[order] // width, nodes[order]
    ends = np.cumsum(np.bincount(parents, minlength=len(start))[::-1])[::-1]
    begins = (ends - np.bincount(parents, minlength=len(start))).tolist()
    ends, nodes, lengths = ends.tolist(), nodes.tolist(), (end - start).tolist()
    leaves, turns = [], []
    stack, depths, turn = [0], [0], 0
    while stack:
        node, above = stack.pop(), depths.pop()
        turn = min(turn, above)
        depth = above + lengths[node]
        first, last = begins[node], ends[node]
        if first == last:
            leaves.append(size - depth)
            turns.append(turn)
            turn = depth
        else:
            stack += nodes[first:last]
            depths += [depth] * (last - first)
    return np.array(leaves), np.array(turns[1:], dtype=np.int32)
