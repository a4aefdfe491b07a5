"""Suffix arrays by linear grouping construction.

Every suffix belongs to a group that shares a prefix. Groups are processed from
the largest down: each member looks up the nearest earlier suffix in a smaller
group, whose prefix it then extends, and the extended suffixes split off from
their groups. At the end a group's prefix is the Lyndon prefix of its suffixes.
Suffixes of one group are ordered by what follows that prefix, so one pass from
the smallest suffix up writes each group's order in place: nothing is renamed
and no smaller text is sorted first.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an integer sequence, in lexicographic order."""
    n = len(text)
    by_symbol = np.argsort(text, kind="stable")
    sorted_text = text[by_symbol]
    firsts = np.flatnonzero(np.concatenate([[True], sorted_text[1:] != sorted_text[:-1]])) if n else np.zeros(0, int)
    ends = np.append(firsts[1:], n)
    group_of = np.empty(n, int)
    group_of[by_symbol] = np.repeat(firsts, ends - firsts)
    place_of = np.empty(n, int)
    place_of[by_symbol] = np.arange(n)
    order, group, place = by_symbol.tolist(), group_of.tolist(), place_of.tolist()
    group_end = dict(zip(firsts.tolist(), ends.tolist()))
    smaller = [-1] * n

    end = n
    while end:
        start = group[order[end - 1]]
        extended: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else (order[start],):
            before = i - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[i] = before
            if before >= 0:
                extended[before] = extended.get(before, 0) + 1
        for times in sorted(set(extended.values()), reverse=True):
            tails: dict[int, int] = {}
            for i, n_times in extended.items():
                if n_times == times:
                    old = group[i]
                    tail = tails.get(old, group_end[old]) - 1
                    other, at = order[tail], place[i]
                    order[at], order[tail], place[other], place[i] = other, i, at, tail
                    tails[old] = tail
            for old, tail in tails.items():
                if tail > old:
                    group_end[tail], group_end[old] = group_end[old], tail
                    for i in order[tail : group_end[tail]]:
                        group[i] = tail
        end = start

    result, free = [-1] * n, {g: g for g in group_end}
    written = [False] * n
    for k in range(-1, n):
        i = (n if k < 0 else result[k]) - 1
        while i >= 0 and not written[i]:
            own = group[i]
            result[free[own]] = i
            free[own] += 1
            written[i] = True
            i = smaller[i]
    return np.array(result, int)
