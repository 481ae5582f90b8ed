"""A minimal acyclic transducer from words to token ids, in flat arrays that can be mapped.

Words with a common ending share states. Each arc carries how many words sort before its branch,
so the sum along a word's path is the word's number, and that number points to its ids. Many
words are looked up at once, one byte of each per step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def build(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> np.ndarray:
    """The transducer of ``words`` (sorted, distinct, not empty) as one array of 64-bit numbers."""
    registered: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    sizes: list[int] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in registered:
            registered[key] = len(states)
            states.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return registered[key]

    open_nodes, last = [[False, []]], b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        while len(open_nodes) > shared + 1:  # nothing can be added below these any more
            done = freeze(open_nodes.pop())
            open_nodes[-1][1].append((last[len(open_nodes) - 1], done))
        open_nodes += [[False, []] for _ in word[shared:]]
        if word:
            open_nodes[-1][0] = True
        last = word
    root = freeze(open_nodes[0])

    arcs = []
    for state, (final, out) in enumerate(states):
        before = int(final)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, before))
            before += sizes[target]
    table = np.array(arcs, dtype=np.int64).reshape(-1, 3)
    ends = np.cumsum([0, *map(len, ids)])
    flat = [i for word_ids in ids for i in word_ids]
    head = [len(arcs), len(states), len(ids), root]
    return np.concatenate([head, table.T.ravel(), [final for final, _ in states], ends, flat]).astype(np.int64)


class Lexicon:
    """Looks words up in an array made by :func:`build`, which may be a memory map."""

    def __init__(self, data: np.ndarray):
        arcs, states, words, self.root = (int(n) for n in data[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, words + 1])
        self.keys, self.targets, self.before, self.final, self.ends = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.flat = data[cuts[-1]:]

    def ids(self, words: Sequence[bytes]) -> list[np.ndarray | None]:
        """The ids of each word, or None for a word that is not in the lexicon."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0) if len(self.keys) else np.zeros(0, np.int64)
        known = np.zeros(len(words), bool)
        step = 0
        while len(alive):
            key = state[alive] << 8 | text[starts[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            alive, arc = alive[hit], arc[hit]
            state[alive] = self.targets[arc]
            number[alive] += self.before[arc]
            step += 1
            ended = lengths[alive] == step
            known[alive[ended]] = self.final[state[alive[ended]]] == 1
            alive = alive[~ended]
        return [self.flat[self.ends[n]:self.ends[n + 1]] if k else None for n, k in zip(number.tolist(), known.tolist())]
