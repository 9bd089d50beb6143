"""Brute-force versions of the library's algorithms, for comparison on small inputs."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np


def units(x: float) -> int:
    return int(round(x * 1e7))


def fit_brute_force(points, k: int, max_iter: int):
    """Farthest-first start plus Lloyd passes, written directly from the rules."""
    if not points:
        return []
    pts = np.array([(units(a), units(b)) for a, b in points], dtype=np.int64)
    u = pts[:, 0].astype(np.float64)
    v = pts[:, 1].astype(np.float64)
    first = min(map(tuple, pts.tolist()))
    centres = [(float(first[0]), float(first[1]))]
    d = (u - centres[0][0]) ** 2 + (v - centres[0][1]) ** 2
    while len(centres) < k:
        m = d.max()
        if m == 0:
            break
        idx = np.nonzero(d == m)[0]
        best = min((int(pts[i, 0]), int(pts[i, 1])) for i in idx)
        centres.append((float(best[0]), float(best[1])))
        d = np.minimum(d, (u - best[0]) ** 2 + (v - best[1]) ** 2)
    for _ in range(max_iter):
        dist = np.stack([(u - cu) ** 2 + (v - cv) ** 2 for cu, cv in centres], axis=1)
        lab = np.argmin(dist, axis=1)
        new = list(centres)
        for c in range(len(centres)):
            mem = pts[lab == c]
            if len(mem):
                n = len(mem)
                new[c] = (
                    float(Fraction(int(mem[:, 0].sum()), n)),
                    float(Fraction(int(mem[:, 1].sum()), n)),
                )
        if new == centres:
            break
        centres = new
    return [(i, cu / 1e7, cv / 1e7) for i, (cu, cv) in enumerate(centres)]


def haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(h, 1.0)))


def silhouette_sq(points, labels):
    """Mean silhouette with squared Euclidean distance, pairwise."""
    pts = np.array(points, dtype=np.float64)
    lab = np.array(labels)
    ids = sorted(set(labels))
    if len(ids) < 2:
        return None
    s = []
    for i in range(len(pts)):
        d = ((pts - pts[i]) ** 2).sum(axis=1)
        own = lab == lab[i]
        n_own = own.sum()
        if n_own <= 1:
            s.append(0.0)
            continue
        a = d[own].sum() / (n_own - 1)
        b = min(d[lab == c].mean() for c in ids if c != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))
