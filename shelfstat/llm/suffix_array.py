"""Suffix arrays by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def lyndon_groups(letters: Sequence[int]) -> tuple[list[list[int]], list[int]]:
    """The suffixes grouped by their longest Lyndon prefix, in ascending order, and their pointers.

    Groups start as the suffixes of one first letter and are finished from the
    highest down. Each finished suffix points to the nearest one before it in a
    lower group. That one's Lyndon prefix grows by the finished group's, so it
    moves to a new group just above its old one; the more suffixes of the
    finished group point to it, the higher.
    """
    names = {letter: name for name, letter in enumerate(sorted(set(letters)))}
    group = [names[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in names]
    for place, name in enumerate(group):
        members[name].append(place)
    lower = list(range(-1, len(members) - 1))
    upper = list(range(1, len(members) + 1))
    before, finished, order = [-1] * len(group), bytearray(len(group)), []
    current = len(members) - 1
    while current >= 0:
        mine = sorted(place for place in members[current] if group[place] == current)
        pointed: Counter[int] = Counter()
        for place in mine:
            left = place - 1
            while left >= 0 and finished[left]:
                left = before[left]
            before[place] = left
            finished[place] = 1
            if left >= 0:
                pointed[left] += 1
        raised: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place, times in pointed.items():
            raised[group[place], times].append(place)
        for old, times in sorted(raised, reverse=True):  # the last one put above a group is the lowest of the new
            new, over = len(members), upper[old]
            members.append(raised[old, times])
            for place in members[new]:
                group[place] = new
            lower.append(old)
            upper.append(over)
            lower[over] = upper[old] = new
        order.append(mine)
        current = lower[current]
    order.reverse()
    return order, before


def suffix_array(letters: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``letters`` in ascending order, in time linear in their number.

    Every suffix in the final order, beginning with the empty one, puts those
    before it that its start completes, found through the pointers, at the next
    free places of their groups.
    """
    order, before = lyndon_groups(letters)
    size = len(letters)
    free, placed, found = [0] * size, bytearray(size), [-1] * size
    start = 0
    head = [0] * len(order)
    for number, mine in enumerate(order):
        head[number] = start
        start += len(mine)
        for place in mine:
            free[place] = number
    for rank in range(-1, size):
        place = (found[rank] if rank >= 0 else size) - 1
        while place >= 0 and not placed[place]:
            number = free[place]
            found[head[number]] = place
            head[number] += 1
            placed[place] = 1
            place = before[place]
    return found
