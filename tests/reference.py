"""Plain-Python versions of the ranking steps, used to check the Spark jobs."""

import math
import re

from newsrank.functions.porter import stem

TOKEN = re.compile(r"[A-Za-z0-9]+")


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def title_distance(a, b) -> float:
    a = " " if not a else a
    b = " " if not b else b
    return levenshtein(a, b) / max(len(a), len(b))


def greedy(hits, k=10, threshold=0.5):
    """hits: (doc_id, score, title); returns kept hits in walk order."""
    kept = []
    for h in sorted(hits, key=lambda h: (-h[1], h[0])):
        if len(kept) >= k:
            break
        if all(title_distance(x[2], h[2]) >= threshold for x in kept):
            kept.append(h)
    return kept


def tokens(text):
    out = []
    for t in TOKEN.findall(text or ""):
        t = t.lower()
        if len(t) > 20 or sum(c.isdigit() for c in t) > 4 or re.search(r"(.)\1{3}", t):
            continue
        out.append(t)
    return out


def terms(text, stop):
    return [stem(t) for t in tokens(text) if t not in stop]


def dph(tf, cf, dl, n, total, exact=False):
    if tf == 0 or cf == 0 or dl == 0:
        return 0.0
    avgdl = total / n if exact else float(total // n)
    r = n / cf if exact else float(n // cf)
    f = 0.99999 if tf == dl else tf / dl
    inner = tf * avgdl / dl * r
    if inner <= 0:
        return 0.0
    s = (1 - f) ** 2 / (tf + 1) * (tf * math.log2(inner) + 0.5 * math.log2(2 * math.pi * tf * (1 - f)))
    return s if math.isfinite(s) else 0.0
