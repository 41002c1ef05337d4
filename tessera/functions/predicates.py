"""Filter predicates as Columns: exact terms, ranges, patterns, nested and boolean combinations.

Every leaf is wrapped so that a null (unknown) test counts as false; a
``must_not`` over an unknown value then keeps the row instead of dropping it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def known(p: Column) -> Column:
    """A predicate with null treated as false."""
    return F.coalesce(p, F.lit(False))


def term(col: Column, value, case_insensitive: bool = False) -> Column:
    """Exact match on one value (optionally ignoring case)."""
    return known(F.lower(col) == F.lower(F.lit(value))) if case_insensitive else known(col == F.lit(value))


def terms(col: Column, values: Sequence, multi_valued: bool = False) -> Column:
    """Match any of ``values``; on an array column, any element matching counts."""
    if multi_valued:
        return known(F.arrays_overlap(col, F.array(*[F.lit(v) for v in values])))
    return known(col.isin(*values))


def terms_set(col: Column, values: Sequence, minimum: Column) -> Column:
    """At least ``minimum`` (a per-row count) of ``values`` present in the array column."""
    return known(F.size(F.array_intersect(col, F.array(*[F.lit(v) for v in values]))) >= minimum)


def in_range(col: Column, gte=None, gt=None, lte=None, lt=None) -> Column:
    """Bounds test; omitted bounds are open."""
    p = F.lit(True)
    for bound, op in ((gte, col.__ge__), (gt, col.__gt__), (lte, col.__le__), (lt, col.__lt__)):
        if bound is not None:
            p = p & op(F.lit(bound))
    return known(p)


def exists(col: Column, is_array: bool = False) -> Column:
    """The field has a value (a non-empty array for array fields)."""
    return known(F.size(col) > 0) if is_array else col.isNotNull()


def prefix(col: Column, value: str) -> Column:
    return known(col.startswith(value))


def wildcard(col: Column, pattern: str) -> Column:
    """Whole-value wildcard match: ``*`` any run, ``?`` one character."""
    like = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_").replace("*", "%").replace("?", "_")
    return known(col.like(like))


def regexp(col: Column, pattern: str) -> Column:
    """Whole-value regular-expression match (Java syntax)."""
    return known(col.rlike(f"^(?:{pattern})$"))


def bool_filter(must: Sequence[Column] = (), should: Sequence[Column] = (), must_not: Sequence[Column] = (),
                minimum_should_match: int | None = None) -> Column:
    """AND of ``must``, none of ``must_not``, and at least ``minimum_should_match`` of ``should``.

    Without must clauses, one should clause is required by default; with them, none.
    """
    p = F.lit(True)
    for m in must:
        p = p & known(m)
    for n in must_not:
        p = p & ~known(n)
    if should:
        need = minimum_should_match if minimum_should_match is not None else (0 if must else 1)
        hits = sum((known(s).cast("int") for s in should), F.lit(0))
        p = p & (hits >= need)
    return p


def nested(col: Column, condition) -> Column:
    """All conditions hold on the same array element: ``condition`` maps an element Column to a predicate."""
    return known(F.exists(col, lambda e: known(condition(e))))


def match_all() -> Column:
    return F.lit(True)


def branch(routes: Sequence[tuple[str, Column]], default: str = "default") -> Column:
    """Name of the first route whose predicate holds (unknown counts as false), else ``default``."""
    out = None
    for name, p in routes:
        out = F.when(known(p), F.lit(name)) if out is None else out.when(known(p), F.lit(name))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
