"""Row predicates of the registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sole_value(value: str,
               slots: tuple[tuple[str, str], ...] = (("breed1", "breed1_mixed"), ("breed2", "breed2_mixed"))) -> Column:
    """True when the row is purely of ``value``.

    For two (slot, mark) pairs: the value sits in one slot, that slot's
    mark is NULL and every other slot is NULL.  Each branch checks only its
    own mark, so a row with the value in both slots matches neither.
    Comparison is exact (case, blanks, accents and Unicode form count).
    The result is never NULL: unknown comparisons count as false.
    """
    branches = []
    for i, (slot, mark) in enumerate(slots):
        cond = (F.col(slot) == F.lit(value)) & F.col(mark).isNull()
        for j, (other, _) in enumerate(slots):
            if j != i:
                cond = cond & F.col(other).isNull()
        branches.append(F.coalesce(cond, F.lit(False)))
    out = branches[0]
    for b in branches[1:]:
        out = out | b
    return out
