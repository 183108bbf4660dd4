"""Pack items of integer sizes into as few bins as possible by bin completion.

Bins are filled around the largest item left. A first packing gives each the
best fit; it stands as long as no better one is known. Branch and bound then
tries the other fillings that no filling dominates, and gives up a branch as
soon as the empty space it has left behind leaves no room for improvement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

# Fillings that the search for one kind of bin looks at before it settles for the best so far.
SEARCH_STEPS = 20_000

# Sizes that the search over whole packings looks at before it settles for the best so far. The search for the fewest
# bins can take forever; it ends earlier where the best packing reaches the bound or nothing is left to try.
EFFORT = 300_000


class Slot(NamedTuple):
    """Items ``first`` up to ``stop`` of one size go to bins ``bin``, ``bin + 1``, ..., each at ``offset``."""

    size: int
    first: int
    stop: int
    bin: int
    offset: int


def _complete(gap: int, sizes: list[int], counts: dict[int, int]) -> list[int]:
    """Items of the given sizes (falling) that leave the least of ``gap`` empty.

    The first filling tried is the best fit: always the largest item that
    fits. Branches are other choices, larger items first, so a filling that
    another dominates (one item swapped for smaller ones that leave no less)
    comes later; one is cut where all that may still go in cannot beat the
    best waste.
    """
    best: list[int] = []
    waste, steps = gap, 0
    left = [0] * (len(sizes) + 1)
    for i in range(len(sizes) - 1, -1, -1):
        left[i] = min(gap, left[i + 1] + sizes[i] * counts[sizes[i]])
    smallest = sizes[-1] if sizes else gap + 1

    def place(i: int, room: int, chosen: list[int]) -> None:
        nonlocal best, waste, steps
        steps += 1
        if room < waste:
            best, waste = list(chosen), room
        if not waste or room < smallest:
            return
        while i < len(sizes) and waste and steps < SEARCH_STEPS and room - left[i] < waste:
            size = sizes[i]
            if size <= room:
                for n in range(min(counts[size], room // size), 0, -1):
                    place(i + 1, room - n * size, chosen + [size] * n)
                    if not waste or steps >= SEARCH_STEPS:
                        return
            i += 1

    place(0, gap, [])
    return best


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each ``small`` size up to half a bin: items too large to share a bin
    with it stand alone, other items over half a bin get one each, and what
    their bins cannot take of the items from ``small`` to half a bin needs more.
    """
    sizes = sorted(counts, reverse=True)
    number = [0, *accumulate(counts[s] for s in sizes)]
    total = [0, *accumulate(s * counts[s] for s in sizes)]
    over_half = sum(2 * s > capacity for s in sizes)
    bound, alone = number[over_half], over_half
    for i in range(over_half, len(sizes)):
        while alone and sizes[alone - 1] + sizes[i] <= capacity:
            alone -= 1
        free = (number[over_half] - number[alone]) * capacity - (total[over_half] - total[alone])
        bound = max(bound, number[over_half] - (free - total[i + 1] + total[over_half]) // capacity)
    return bound


def _fillings(capacity: int, counts: dict[int, int]) -> list[tuple[int, ...]]:
    """Fillings of a bin around the largest item, least waste first, without those that another one dominates.

    A filling is dominated if an item left out could take the place of some of
    its items, or of none: these would fit wherever that item goes instead.
    """
    sizes = sorted(counts, reverse=True)
    found, steps = [], 0

    def place(i: int, room: int, chosen: tuple[int, ...]) -> None:
        nonlocal steps
        steps += 1
        while i < len(sizes) and sizes[i] > room:
            i += 1
        if i == len(sizes):
            left_out = [s for s in sizes if counts[s] > (s == sizes[0]) + chosen.count(s)]
            sums = {0}
            for size in chosen[:12]:
                sums |= {size + other for other in sums}
            if not any(part < s <= part + room for s in left_out for part in sums):
                found.append((room, chosen))
            return
        for n in range(min(counts[sizes[i]] - (i == 0), room // sizes[i]), -1, -1):
            if steps < SEARCH_STEPS:
                place(i + 1, room - n * sizes[i], chosen + (sizes[i],) * n)

    place(0, capacity - sizes[0], ())
    return [(sizes[0], *chosen) for _, chosen in sorted(found, key=lambda f: f[0])]


def _choices(capacity: int, counts: dict[int, int], fewer: bool) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fillings around the largest item and how many bins get them: as many as can be and, with ``fewer``, halves of that."""
    for filling in _fillings(capacity, counts):
        times = min(counts[s] // filling.count(s) for s in filling)
        while times:
            yield filling, times
            times = times // 2 if fewer else 0


def _without(counts: dict[int, int], filling: tuple[int, ...], times: int) -> dict[int, int]:
    left = dict(counts)
    for size in filling:
        left[size] -= times
    return {size: n for size, n in left.items() if n}


def _best_fit(capacity: int, counts: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
    """A packing in which every bin, filled around the largest item left, has the least waste."""
    packing = []
    while counts:
        largest = max(counts)
        others = _without(counts, (largest,), 1)
        room = capacity - largest
        filling = (largest, *_complete(room, sorted((s for s in others if s <= room), reverse=True), others))
        times = min(counts[s] // filling.count(s) for s in filling)
        packing.append((filling, times))
        counts = _without(counts, filling, times)
    return packing


def _search(counts: dict[int, int], capacity: int, best: list, bound: int, effort: int, fewer: bool) -> list:
    """The best packing found by branch and bound, ``best`` if none needs fewer bins."""
    fewest, path, seen = sum(times for _, times in best), [], {}
    open_nodes = [(counts, 0, _choices(capacity, counts, fewer))]
    while open_nodes and effort > 0 and fewest > bound:
        left, used, choices = open_nodes[-1]
        choice = next(choices, None)
        if choice is None:
            open_nodes.pop()
            path = path[:-1]
            continue
        effort -= len(left)
        rest, bins = _without(left, *choice), used + choice[1]
        if bins + least_bins(rest, capacity) >= fewest:
            continue
        if not rest:
            best, fewest = [*path, choice], bins
        elif seen.get(state := tuple(sorted(rest.items())), fewest) > bins:
            seen[state] = bins
            open_nodes.append((rest, bins, _choices(capacity, rest, fewer)))
            path = [*path, choice]
    return best


def fewest_bins(counts: dict[int, int], capacity: int, effort: int = EFFORT) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many bins get each, with as few bins as the search finds.

    The first search gives a filling to as many bins as it can, which leaves few
    branches however many items there are; the second may stop at fewer.
    """
    best, bound = _best_fit(capacity, counts), least_bins(counts, capacity)
    for fewer in (False, True):
        if sum(times for _, times in best) > bound:
            best = _search(counts, capacity, best, bound, effort, fewer)
    return best


def pack_sizes(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Slots for all items, given how many there are of each size (1 to ``capacity``).

    One filling serves as many bins as the counts allow, so the work depends on
    the number of different sizes and not on the number of items.
    """
    counts = {size: n for size, n in counts.items() if n}
    taken = dict.fromkeys(counts, 0)
    slots, bins = [], 0
    for filling, times in fewest_bins(counts, capacity):
        offset = 0
        for size in filling:
            slots.append(Slot(size, taken[size], taken[size] + times, bins, offset))
            taken[size] += times
            offset += size
        bins += times
    return slots
