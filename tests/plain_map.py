"""Plain Python versions of map results, over rows as the raw tables deliver them."""

import math
import re

RADIUS = 6_371_000.0


def number(text):
    text = (text or "").strip(" \t\n\r\f\v")
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63 else None


def degrees(text):
    try:
        value = float((text or "").strip(" \t\n\r\f\v"))
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def current(rows):
    """Id to row, in the highest version."""
    latest = {}
    for r in rows:
        i, v = number(r["id"]), number(r["version"])
        if i is not None and v is not None and (i not in latest or v > latest[i][0]):
            latest[i] = (v, r)
    return {i: r for i, (_, r) in latest.items()}


def has(row, key):
    return any(t["k"] == key for t in row["tags"] or [])


def metres(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * RADIUS * math.asin(min(1, math.sqrt(h)))


def places(nodes):
    found = {i: (degrees(r["lat"]), degrees(r["lon"])) for i, r in current(nodes).items()}
    return {i: p for i, p in found.items() if None not in p}


def road_islands(ways):
    at, roads = {}, {i: {number(n) for n in r["nds"] or []} - {None} for i, r in current(ways).items() if has(r, "highway")}
    for i, nodes in roads.items():
        for n in nodes:
            at.setdefault(n, []).append(i)
    island = {}
    for start in sorted(roads):
        open_roads = [start] if start not in island else []
        while open_roads:
            i = open_roads.pop()
            if i not in island:
                island[i] = start
                open_roads += [j for n in roads[i] for j in at[n]]
    sizes = list(island.values())
    return {i: (first, sizes.count(first)) for i, first in island.items()}


def road_graph(ways, nodes):
    where, paths, seen = places(nodes), {}, {}
    for i, r in current(ways).items():
        if has(r, "highway"):
            path = [n for n in map(number, r["nds"] or []) if n in where]
            paths[i] = [n for k, n in enumerate(path) if not k or path[k - 1] != n]
            for n in paths[i]:
                seen[n] = seen.get(n, 0) + 1
    found = {}
    for i, path in paths.items():
        piece, start, length = 0, 0, 0.0
        for k in range(1, len(path)):
            length += metres(where[path[k - 1]], where[path[k]])
            if seen[path[k]] > 1 or k == len(path) - 1:
                found[i, piece] = (path[start], path[k], length)
                piece, start, length = piece + 1, k, 0.0
    return found
