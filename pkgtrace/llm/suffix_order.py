"""Suffix arrays in linear time by grouping suffixes by their Lyndon prefixes.

Suffixes start in one group per first symbol.  Groups are taken from the
highest to the lowest.  When a group is taken, all its suffixes share their
longest Lyndon prefix; for each of them, the nearest earlier suffix of a lower
group is one whose known prefix is continued by this group, so it moves up
within its own group.  Afterwards the suffixes are emitted in order: each
emitted suffix places those whose Lyndon prefix ends where it starts.
"""

from __future__ import annotations


def suffix_order(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols``, smallest suffix first."""
    n = len(symbols)
    group, previous, sizes_upwards = _lyndon_groups(symbols)
    free, start = {}, 0
    for g, size in sizes_upwards:
        free[g] = start
        start += size
    order = [-1] * n
    placed = bytearray(n)
    for i in range(-1, n):
        j = (order[i] if i >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = previous[j]
    return order


def _lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int], list[tuple[int, int]]]:
    """Group of each suffix, its nearest earlier suffix of a lower group, and group sizes upwards."""
    alphabet = {s: g for g, s in enumerate(sorted(set(symbols)))}
    group = [alphabet[s] for s in symbols]
    members: list[list[int]] = [[] for _ in alphabet]
    for i, g in enumerate(group):
        members[g].append(i)
    # Groups form a list in order; new ones enter it right above the group they come from.
    above, below = [*range(1, len(alphabet)), -1], list(range(-1, len(alphabet) - 1))
    previous = [-1] * len(symbols)
    skip = list(range(len(symbols)))  # leads from suffixes of taken groups to an earlier one
    sizes = []
    current = len(alphabet) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in own:
            skip[i] = i - 1
        continued: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0:
                to = skip[j]
                if to == j:
                    break
                if to >= 0:
                    skip[j] = to = skip[to]
                j = to
            previous[i] = j
            if j >= 0:
                continued[j] = continued.get(j, 0) + 1
        if own:
            sizes.append((current, len(own)))
        # Followed by more copies of this prefix, a suffix is larger.
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in continued.items():
            moved.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moved, reverse=True):
            new, up = len(members), above[old]
            members.append(moved[times, old])
            for j in members[new]:
                group[j] = new
            above.append(up)
            below.append(old)
            above[old] = below[up] = new
        current = below[current]
    return group, previous, sizes[::-1]
