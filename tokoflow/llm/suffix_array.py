"""Suffix sorting in linear time by grouping Lyndon prefixes."""

from __future__ import annotations


def previous_smaller(text: bytes) -> list[int]:
    """For each suffix the nearest one to its left that is smaller, or -1."""
    found = [-1] * len(text)
    for i in range(1, len(text)):
        j = i - 1
        while j >= 0:
            size = 16
            a, b = text[j:j + size], text[i:i + size]
            while a == b:
                size *= 8
                a, b = text[j:j + size], text[i:i + size]
            if a < b:
                break
            j = found[j]
        found[i] = j
    return found


def suffix_array(text: bytes) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order.

    Suffixes start out grouped by first byte. Groups are taken in descending
    order; every suffix whose next smaller-suffix children lie in the group
    moves behind its own group, the further the more such children it has.
    When all are done a group holds the suffixes with one longest Lyndon
    prefix. One ascending pass then puts each suffix in its place: the one
    before a placed suffix, and the chain of previous smaller ones from
    there, come next in their groups. Nothing is renamed or sorted again.
    """
    text += b"\0" if not text or min(text) > 0 else b""
    if text[-1] != 0 or text.count(0) != 1:
        raise ValueError("the text must not contain zero bytes")
    size = len(text)
    parent = previous_smaller(text)
    heads, total = [0] * 256, 0
    for byte in range(256):
        heads[byte], total = total, total + text.count(byte)
    group = [heads[byte] for byte in text]
    end = [0] * size
    place, order, free = [0] * size, [0] * size, heads[:]
    for i, byte in enumerate(text):
        at = free[byte]
        order[at], place[i], free[byte] = i, at, at + 1
        end[group[i]] = at

    last = size - 1
    while last >= 0:
        first = group[order[last]]
        children: dict[int, int] = {}
        for at in range(first, last + 1):
            above = parent[order[at]]
            if above >= 0:
                children[above] = children.get(above, 0) + 1
        by_count: dict[int, list[int]] = {}
        for i, count in children.items():
            by_count.setdefault(count, []).append(i)
        for count in sorted(by_count, reverse=True):
            ends: dict[int, int] = {}
            for i in by_count[count]:
                own = group[i]
                tail = end[own]
                ends.setdefault(own, tail)
                other, at = order[tail], place[i]
                order[at], place[other] = other, at
                order[tail], place[i] = i, tail
                end[own] = tail - 1
            for own, tail in ends.items():
                start = end[own] + 1
                for at in range(start, tail + 1):
                    group[order[at]] = start
                end[start] = tail
        last = first - 1

    result, done, free = [0] * size, [False] * size, list(range(size))
    result[0], done[size - 1] = size - 1, True
    for at in range(size):
        i = result[at] - 1
        while i >= 0 and not done[i]:
            own = group[i]
            result[free[own]], done[i] = i, True
            free[own] += 1
            i = parent[i]
    return result[1:]
