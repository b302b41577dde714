"""Double-array trie (Aoe, 1989), stored as flat arrays so that traversals can be vectorized."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A trie in which ``child = base[node] + byte`` is a valid edge if ``check[child] == node``.

    The root is node 0. ``value[node]`` is the value of the key ending at that node, or -1 if none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie, placing each node's children at the first offset where their slots are free."""
    is_occupied = bytearray(b"\1" * 256)
    bases = {}
    parents = {}
    terminal_values = {}
    queue = deque([(0, 0, sorted(values))])
    first_free = 0
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            terminal_values[node], keys = values[keys[0]], keys[1:]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        is_occupied.extend(bytes(max(is_occupied.rfind(1) + 257 - len(is_occupied), 0)))
        min_byte = min(children)
        slot = first_free = is_occupied.find(0, first_free)
        while any(is_occupied[slot - min_byte + byte] for byte in children):
            slot = is_occupied.find(0, slot + 1)
        bases[node] = slot - min_byte
        for byte, group in children.items():
            child = bases[node] + byte
            is_occupied[child], parents[child] = 1, node
            queue.append((child, depth + 1, group))

    trie = DoubleArrayTrie(
        *(np.full(len(is_occupied) + 256, fill_value) for fill_value in (0, -1, -1))
    )
    for array, entries in zip(trie, (bases, parents, terminal_values)):
        array[list(entries)] = list(entries.values())
    return trie
