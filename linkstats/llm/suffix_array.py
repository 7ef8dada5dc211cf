"""Suffix arrays in linear time by grouping, after the principle of sorting suffixes by their Lyndon prefixes.

First the suffixes are gathered in groups by their longest Lyndon prefix. Groups
are handled from the highest to the lowest: each suffix points back at the
nearest one in a lower group, and suffixes pointed at move up, the further the
more often they are pointed at. Then the finished groups, read in ascending
order, give every suffix its final place without renaming anything.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order. The last symbol must be smaller than all others."""
    size = len(text)
    starts: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        starts.setdefault(symbol, []).append(i)
    members = [starts[symbol] for symbol in sorted(starts)]
    group = [0] * size
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    above, below = [*range(1, len(members)), -1], [*range(-1, len(members) - 1)]
    smaller, jump, done = [-1] * size, [-1] * size, bytearray(size + 1)

    g = len(members) - 1
    while g >= 0:
        own = members[g] = sorted([i for i in members[g] if group[i] == g])
        pointers: dict[int, int] = {}
        for i in own:
            j = i - 1
            if done[j]:
                while done[j]:
                    j = jump[j]
                jump[i - 1] = j
            smaller[i] = jump[i] = j
            done[i] = 1
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, n in pointers.items():
            moves.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, moved, over = len(members), moves[n, old], above[old]
            members.append(moved)
            for j in moved:
                group[j] = new
            above.append(over)
            below.append(old)
            above[old] = below[over] = new
        g = below[g]

    place, lowest = [0] * len(members), 0
    g = group[size - 1]
    while g >= 0:
        place[g] = lowest
        lowest += len(members[g])
        g = above[g]
    order, placed = [-1] * size, bytearray(size + 1)
    order[0], placed[size - 1], placed[size] = size - 1, 1, 1
    for i in range(size):
        j = order[i] - 1
        while not placed[j]:
            own = group[j]
            order[place[own]] = j
            place[own] += 1
            placed[j] = 1
            j = smaller[j]
    return order
