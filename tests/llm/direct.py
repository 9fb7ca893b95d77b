"""Plain computations to compare the operators with, for small input."""

from __future__ import annotations

import hashlib
import re

import numpy as np


def cheapest_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try every sequence of edits, with up to two new turns in each gap."""
    after = {"": "", "s": "s", "u": "u", "a": "a"}
    best = None
    names = {"u": "user", "a": "assistant"}

    def allowed(last: str, new: str) -> bool:
        return last + new in ("s", "u", "su", "ua", "au")

    def go(k: int, last: str, cost: int, edits: str, out: tuple) -> None:
        nonlocal best
        if best and cost > best[0]:
            return
        for inserted in range(3):
            if k == len(turns):
                if last in ("", "a") and (best is None or (cost, edits) < best[:2]):
                    best = cost, edits, list(out)
            else:
                (role, text), fault = turns[k], faults[k]
                go(k + 1, last, cost + 4, edits + "D", out)
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    if allowed(last, role[:1] or " "):
                        go(k + 1, after.get(role[:1], "?"), cost + extra, edits + "K", (*out, (role, text)))
                    for new in "ua":
                        if allowed(last, new):
                            go(k + 1, new, cost + 3 + extra, edits + "R", (*out, (names[new], text)))
            new = "a" if last == "u" else "u"
            last, cost, edits, out = new, cost + 3, edits + "I", (*out, (names[new], ""))

    go(0, "", 0, "", ())
    return best


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The report of one conversation's (turn, role, text) rows."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [(a[1][:1] or " ") + (b[1][:1] or " ") for a, b in zip(turns, turns[1:])]
    cost, edits, out = cheapest_repair([t[1:] for t in turns], faults)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, digest)


def hard_negatives(rows: list[tuple[int, int, list[float]]], anchors: set[int]) -> list[tuple]:
    """(anchor, positive, rank, negative, positive score, negative score) of (key, label, vector) rows."""
    out = []
    whole = [(k, label, [int(np.floor(256 * float(x))) for x in v]) for k, label, v in rows]
    for place, (anchor, label, vector) in enumerate(whole):
        if anchor in anchors:
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, other) for n, (k, other, v) in enumerate(whole) if n != place)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(-s, k) for s, k, other in scored if other != label and 80 * -score <= 100 * -s <= 100 * -score][:5]
                out += [(anchor, positive, rank + 1, k, -score, s) for rank, (s, k) in enumerate(fits)]
    return sorted(out)


def nearest(rows: list[tuple[int, list[float]]], queries: set[int], k: int) -> dict[int, list[tuple[float, int]]]:
    """Distance and key of the nearest rows, for distinct keys."""
    vectors = np.array([v for _, v in rows], float)
    keys = [key for key, _ in rows]
    found = {}
    for place, key in enumerate(keys):
        if key in queries:
            far = np.sqrt(((vectors - vectors[place])**2).sum(1))
            found[key] = sorted((far[j], keys[j]) for j in range(len(keys)) if j != place)[:k]
    return found
