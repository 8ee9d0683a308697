"""Column builders for the sale record grammar of the till log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.config import RECORD_FIELDS, RECORD_GUARD, RECORD_PATTERN, RecordGuard
from brewline.functions.common import as_column

# Separator placed between captured groups when all ten are taken out in one
# regex pass.  A line that itself holds the separator is split group by group.
_SEP = "\u0000"


def whole_text(pattern: str) -> str:
    """Anchor a pattern to the whole text (``$`` would also accept a trailing newline)."""
    return r"\A(?:" + pattern + r")\z"


def guard_for(pattern: str, guard: RecordGuard | None = None) -> RecordGuard | None:
    """The guard to test before ``pattern``: the given one, else the default pattern's own."""
    if guard is not None:
        return guard
    return RECORD_GUARD if pattern == RECORD_PATTERN else None


def passes_guard(value: Column | str, guard: RecordGuard | None) -> Column:
    """True where the line meets the guard's necessary conditions (null for a null line).

    Conditions run cheapest first, and ``AND`` stops at the first that fails.
    """
    col = as_column(value)
    if guard is None:
        return F.when(col.isNotNull(), F.lit(True))
    cond = col.startswith(guard.prefix) & col.endswith(guard.suffix)
    for pattern in guard.required_patterns:
        cond = cond & col.rlike(pattern)
    return cond


def matches_record(
    value: Column | str, pattern: str = RECORD_PATTERN, guard: RecordGuard | None = None
) -> Column:
    """True where the line fits the record grammar over its whole length.

    The pattern's guard (see :class:`brewline.config.RecordGuard`) is tested
    first, so lines that cannot fit skip the full pattern.
    """
    col = as_column(value)
    return passes_guard(col, guard_for(pattern, guard)) & col.rlike(whole_text(pattern))


def record_parts(
    value: Column | str,
    pattern: str = RECORD_PATTERN,
    groups: int = len(RECORD_FIELDS),
    guard: RecordGuard | None = None,
) -> Column:
    """The captured groups of a line as one ``array<string>``, from a single regex pass.

    ``regexp_replace`` rewrites a fitting line into its groups joined by a
    separator character, and ``split`` cuts them apart.  A line that does not
    fit comes back unchanged and so splits into a different number of parts
    (it cannot hold the separator, or it would take the other path): use
    :func:`parts_fit` to tell.  A line that holds the separator is tested with
    ``rlike`` and its groups are taken one ``regexp_extract`` at a time; if it
    does not fit, the result is null.  Empty groups give ``''``.  A line that
    fails the pattern's guard gives null without running the pattern.
    """
    col = as_column(value)
    anchored = whole_text(pattern)
    packed = F.regexp_replace(col, anchored, _SEP.join(f"${i}" for i in range(1, groups + 1)))
    slow = F.when(
        col.rlike(anchored),
        F.array(*[F.regexp_extract(col, anchored, i) for i in range(1, groups + 1)]),
    )
    parts = F.when(F.instr(col, _SEP) > 0, slow).otherwise(F.split(packed, _SEP, -1))
    return F.when(passes_guard(col, guard_for(pattern, guard)), parts)


def parts_fit(parts: Column | str, groups: int = len(RECORD_FIELDS)) -> Column:
    """True where :func:`record_parts` found a whole-line match (never null)."""
    return F.coalesce(F.size(as_column(parts)) == F.lit(groups), F.lit(False))
