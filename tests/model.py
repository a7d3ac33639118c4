"""A plain sequential model of the promotion rule, used as the expected result in tests."""

from __future__ import annotations

from collections import defaultdict


def qualifying(orders, emit="all"):
    """``orders``: dicts with key, day, pos (sortable) and skus; A and B are 'A' and 'B'.

    Walks each (key, day) group in arrival order with two flags, the way a
    keyed stream processor does, and returns the emitted positions.
    """
    groups = defaultdict(list)
    for o in orders:
        groups[(o["key"], o["day"])].append(o)
    out = []
    for rows in groups.values():
        seen_a = seen_b = done = False
        for o in sorted(rows, key=lambda r: r["pos"]):
            seen_a |= "A" in o["skus"]
            seen_b |= "B" in o["skus"]
            if seen_a and seen_b:
                if emit == "all" or not done:
                    out.append(o["pos"])
                done = True
    return sorted(out)
