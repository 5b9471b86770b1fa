"""A double-array trie of byte strings (Aoe, 1989), with vectorized traversal from many start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np

ROOT, NOTHING = 0, -1


class DoubleArrayTrie:
    """A trie where a node's child for a byte is ``base[node] + byte``, provided ``check[child] == node``."""

    def __init__(self, values: Mapping[bytes, int]):
        """Build the trie. Keys must be non-empty and values non-negative."""
        bases, parents, terminal_values = {}, {}, {}
        occupied, min_base = bytearray(b"\1"), 0
        queue = deque([(ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            branches = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if branches:
                bases[node] = _allocate_cells(occupied, list(branches), min_base)
                min_base = max(min_base, bases[node] - 256)
            for byte, group in branches.items():
                parents[bases[node] + byte] = node
                queue.append((bases[node] + byte, depth + 1, group))

        size = max(bases.values(), default=0) + 256
        self.base = _to_dense_array(bases, size, 0)
        self.check = _to_dense_array(parents, size, NOTHING)
        self.value = _to_dense_array(terminal_values, size, NOTHING)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 1, yield ``(length, starts, values)`` for the key matches that end within ``limits``."""
        nodes = np.full(len(starts), ROOT, np.int32)
        length = 0
        while len(starts):
            children = self.base[nodes] + data[starts + length]
            exists = self.check[children] == nodes
            values = self.value[children]
            length += 1
            matched = np.flatnonzero(exists & (values != NOTHING))
            yield length, starts[matched], values[matched]
            active = np.flatnonzero(exists & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]


def _allocate_cells(occupied: bytearray, branches: list[int], min_base: int) -> int:
    """Find the first base with a free cell for every byte in ``branches`` (sorted ascending), and reserve them."""
    base = min_base
    while True:
        occupied.extend(bytes(max(base + 1024 - len(occupied), 0)))
        if not any(occupied[base + byte] for byte in branches):
            break
        base = occupied.index(0, base + branches[0] + 1) - branches[0]
    for byte in branches:
        occupied[base + byte] = 1
    return base


def _to_dense_array(cells: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(cells)] = list(cells.values())
    return array
