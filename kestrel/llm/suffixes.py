"""Suffix arrays in linear time by grouping, without recursion.

Suffixes that start with the same Lyndon word (their longest prefix that is smaller than all its own
proper suffixes) form a group. The first phase builds these groups from the highest down: each
suffix of a group points to the nearest suffix before it that is in a lower group, and the suffixes
pointed to move up behind the rest of their own group, the further the more pointers they get. The second
phase goes through the order from the lowest suffix up and follows the same pointers, which emits
each group's suffixes in their final order.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """Starts of all suffixes in ascending order. ``text`` holds whole numbers; its last one is its only smallest."""
    n = len(text)
    ordered = np.argsort(text, kind="stable")
    keys = text[ordered]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, n))
    first = np.empty(n, np.int64)
    first[ordered] = np.repeat(starts, sizes)
    place = np.empty(n, np.int64)
    place[ordered] = np.arange(n)
    size = np.zeros(n + 1, np.int64)
    size[starts] = sizes
    # a group is named by where it starts in the order
    order, group, place, size = ordered.tolist(), first.tolist(), place.tolist(), size.tolist()
    before = list(range(-1, n - 1))

    end = n
    while end > 0:
        start = group[order[end - 1]]
        pointers: dict[int, int] = {}
        for i in order[start:end]:
            j = before[i]
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        end = start
        if not pointers:
            continue
        by_count = defaultdict(list)
        for j, count in pointers.items():
            by_count[count].append(j)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for j in moved:  # to the end of its group
                old = group[j]
                size[old] -= 1
                last, at = old + size[old], place[j]
                other = order[last]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
            for j, new in [(j, group[j] + size[group[j]]) for j in moved]:
                group[j] = new
                size[new] += 1

    result, free, placed = [0] * n, list(range(n)), bytearray(n)
    result[0], placed[n - 1] = n - 1, 1
    for i in range(n):
        j = result[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = before[j]
    return result
