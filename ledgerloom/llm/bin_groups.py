"""A grouping genetic algorithm for packing pieces into as few sequences as possible.

An individual assigns a sequence to every piece. Crossover works on whole sequences, which are what makes a packing
good: well-filled sequences of one parent are injected into the other, the sequences there that hold one of their
pieces are dissolved, and the pieces set free are put back by best fit.
"""

from __future__ import annotations

import numpy as np

POPULATION = 10


class Rooms:
    """Open sequences by free room; finds the tightest that still takes a piece."""

    def __init__(self, room: int) -> None:
        self.full = room
        self.count = 0
        self._mask = 0  # bit r: some sequence has r tokens left
        self._by_room: dict[int, list[int]] = {}

    def add(self, sequence: int, room: int) -> None:
        if room:
            self._mask |= 1 << room
            self._by_room.setdefault(room, []).append(sequence)

    def place(self, size: int) -> int:
        fitting = self._mask >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            same = self._by_room[room]
            sequence = same.pop()
            if not same:
                self._mask ^= 1 << room
        else:
            room, sequence = self.full, self.count
            self.count += 1
        self.add(sequence, room - size)
        return sequence


def best_fit(sizes: list[int], capacity: int) -> np.ndarray:
    """Sequences of the pieces, taken in the given order."""
    rooms = Rooms(capacity)
    return np.array([rooms.place(size) for size in sizes], dtype=np.int32)


def least_sequences(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence never share one. For any k, the pieces of at least k tokens fill at least the room
    that those over half, but no longer than the capacity less k, leave to them.
    """
    most = -(-int(sizes.sum()) // capacity)
    for k in np.unique(sizes[sizes * 2 <= capacity]):
        alone = sizes > capacity - k
        large = (sizes * 2 > capacity) & ~alone
        small = (sizes * 2 <= capacity) & (sizes >= k)
        left = int(sizes[small].sum()) - (int(large.sum()) * capacity - int(sizes[large].sum()))
        most = max(most, int(alone.sum() + large.sum()) + max(0, -(-left // capacity)))
    return max(most, int((sizes * 2 > capacity).sum()))


def fitness(assigned: np.ndarray, sizes: np.ndarray, capacity: int) -> float:
    """Mean squared fill: fewer sequences first, then fuller ones beside emptier ones."""
    filled = np.bincount(assigned, sizes) / capacity
    return float((filled**2).sum() / len(filled))


def refit(assigned: np.ndarray, free: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Number the sequences that keep pieces anew, and put the free pieces back by best fit."""
    out = np.empty(len(sizes), dtype=np.int32)
    kept, out[~free] = np.unique(assigned[~free], return_inverse=True)
    rooms = Rooms(capacity)
    rooms.count = len(kept)
    filled = np.bincount(out[~free], sizes[~free], len(kept)).astype(int)
    for sequence in rng.permutation(len(kept)).tolist():
        rooms.add(sequence, capacity - int(filled[sequence]))
    loose = np.flatnonzero(free)
    loose = loose[np.argsort(-sizes[loose] * rng.uniform(0.9, 1.1, len(loose)))]
    out[loose] = [rooms.place(size) for size in sizes[loose].tolist()]
    return out


def cross(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of a that takes over well-filled sequences of b."""
    filled = np.bincount(b, sizes) / capacity
    chosen = rng.random(len(filled)) < filled**8 * rng.uniform(0.1, 0.6)
    injected = chosen[b]
    dissolved = np.zeros(a.max() + 1, dtype=bool)
    dissolved[a[injected]] = True
    free = dissolved[a] & ~injected
    return refit(np.where(injected, b + len(dissolved), a), free, sizes, capacity, rng)


def shake(a: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Dissolve the emptiest sequences and a few others."""
    filled = np.bincount(a, sizes) / capacity
    chance = np.where(filled < np.quantile(filled, 0.05), 0.9, 0.03)
    return refit(a, (rng.random(len(filled)) < chance)[a], sizes, capacity, rng)


def evolve(
    sizes: np.ndarray, capacity: int, population: list[np.ndarray], generations: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """The population after some generations, the fittest first; it ends early at a packing that is proven best.

    An empty population starts from best fits in descending order of size, all but the first with some noise.
    """
    goal = least_sequences(sizes, capacity)

    def ranked(all_: list[np.ndarray]) -> list[np.ndarray]:
        return sorted(all_, key=lambda x: -fitness(x, sizes, capacity))[:POPULATION]

    if not population:
        order = np.argsort(-sizes, kind="stable")
        first = np.empty(len(sizes), dtype=np.int32)
        first[order] = best_fit(sizes[order].tolist(), capacity)
        population = [first]
    if population[0].max() + 1 > goal:
        nothing = np.zeros(len(sizes), dtype=np.int32)
        while len(population) < POPULATION:
            population.append(refit(nothing, np.ones(len(sizes), dtype=bool), sizes, capacity, rng))
        population = ranked(population)
    for _ in range(generations):
        if population[0].max() + 1 <= goal:
            break
        children = []
        for _ in range(POPULATION):
            i, j = np.sort(rng.choice(len(population), 2, replace=False))
            children.append(cross(population[i], population[j], sizes, capacity, rng))
            children.append(shake(children[-1], sizes, capacity, rng))
        population = ranked(population + children)
    return population
