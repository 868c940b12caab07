"""Suffix arrays by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter, defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order, in linear time.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are
    visited from the largest down; a visited group's prefix is appended to the
    nearest earlier suffixes of smaller groups, which move up into groups of
    their own. Then suffixes are emitted from the smallest up: each one settles
    the next place in their groups for the suffixes whose prefix ends where it
    starts, so nothing is ever renamed.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    first = 0
    for at, s in enumerate(order):
        if text[s] != text[order[first]]:
            first = at
        place[s], group[s] = at, first
        size[first] += 1

    smaller = [-1] * n
    high = n
    while high > 0:
        low = group[order[high - 1]]
        repeats: Counter[int] = Counter()
        for s in sorted(order[low:high]):
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                repeats[p] += 1
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for p, times in repeats.items():
            moved[group[p], times].append(p)
        # The more repeats, the larger: the top of each group is filled first.
        for (old, _), members in sorted(moved.items(), reverse=True):
            end = old + size[old]
            start = end - len(members)
            for at, p in enumerate(members, start):
                other, hole = order[at], place[p]
                order[hole], place[other] = other, hole
                order[at], place[p] = p, at
            size[old] -= len(members)
            size[start] = len(members)
            for p in members:
                group[p] = start
        high = low

    # A suffix's place is known once the suffix after its Lyndon prefix is.
    done, result, free = [False] * n, [0] * n, group[:]
    slots = dict.fromkeys(group, 0)

    def settle(s: int) -> None:
        p = s - 1
        while p >= 0 and not done[p]:
            result[free[p] + slots[free[p]]] = p
            slots[free[p]] += 1
            done[p] = True
            p = smaller[p]

    settle(n)
    for at in range(n):
        settle(result[at])
    return result
