"""A plain-Python statement of the title scoring rules, used only as a test oracle."""

from __future__ import annotations

import math
import re
import string

PUNCT = re.escape(string.punctuation)
OUTER = re.compile(f"^[{PUNCT}]+|[{PUNCT}]+$")
WS = re.compile(r"\s+", re.UNICODE)


def _tokens(title: str) -> list[str]:
    out = []
    for raw in WS.split(title):
        if not raw:
            continue
        stripped = OUTER.sub("", raw)
        tok = stripped if len(stripped) >= 2 else raw
        if len(tok) > 1:
            out.append(tok)
    return out


def _is_upper(tok: str) -> bool:
    return tok.upper() == tok and tok.lower() != tok


def _sign(x: float) -> float:
    return (x > 0) - (x < 0)


def _round(x: float, places: int) -> float:
    scale = 10.0 ** places
    return _sign(x) * math.floor(abs(x) * scale + 0.5) / scale + 0.0


def score(title, lexicon: dict, boosters: dict, negators: set) -> tuple | None:
    """``(neg, neut, pos, compound)`` of a title, or None for a null title."""
    if title is None:
        return None
    toks = _tokens(title)
    if not toks:
        return (0.0, 0.0, 0.0, 0.0)
    caps = [_is_upper(t) for t in toks]
    cap_diff = any(caps) and not all(caps)
    lows = [t.lower() for t in toks]
    but = lows.index("but") + 1 if "but" in lows else 0
    vals = []
    for i, low in enumerate(lows):
        v0 = lexicon.get(low, 0.0)
        if v0 == 0:
            vals.append(0.0)
            continue
        v = v0 + (_sign(v0) * 0.733 if caps[i] and cap_diff else 0.0)
        for d, w in ((1, 1.0), (2, 0.95), (3, 0.9)):
            j = i - d
            if j < 0 or lows[j] in lexicon:
                continue
            if lows[j] in boosters:
                b = boosters[lows[j]]
                if caps[j] and cap_diff:
                    b = abs(b) + 0.733
                v = v + _sign(v) * b * w
            if lows[j] in negators or "n't" in lows[j]:
                v = v * -0.74
        k = i + 1
        if but > 0 and k < but:
            v = v * 0.5
        elif but > 0 and k > but:
            v = v * 1.5
        vals.append(v)
    n_excl = title.count("!")
    n_q = title.count("?")
    e = 0.292 * min(n_excl, 4) + (0.18 * n_q if 2 <= n_q <= 3 else (0.96 if n_q > 3 else 0.0))
    total = 0.0
    for x in vals:
        total = total + x
    s = total + e if total > 0 else (total - e if total < 0 else total)
    compound = s / math.sqrt(s * s + 15.0)
    p = 0.0
    q = 0.0
    for x in vals:
        p = p + (x + 1.0 if x > 0 else 0.0)
    for x in vals:
        q = q + (1.0 - x if x < 0 else 0.0)
    z = float(sum(1 for x in vals if x == 0))
    p2 = p + (e if p > q else 0.0)
    q2 = q + (e if q > p else 0.0)
    tot = p2 + q2 + z
    return (_round(q2 / tot, 3), _round(z / tot, 3), _round(p2 / tot, 3), _round(compound, 4))
