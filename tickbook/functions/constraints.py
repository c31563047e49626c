"""Tick table constraints: all columns are non-null, and ``option_kind`` is a call or a put.

Parquet enforces neither, so they are defined here and shared by writers, reports and quarantine.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.conventions import OPTION_KINDS
from tickbook.schema import TICK_COLUMNS

VIOLATION_PREFIX = "null or invalid "
_INVALID_KIND_SQL = f"(option_kind IS NOT NULL AND option_kind NOT IN {OPTION_KINDS})"


class Rule(NamedTuple):
    """A column constraint. ``broken`` is the SQL predicate that matches violating rows."""

    column: str
    name: str
    broken: str


def _rules_for_column(name: str) -> list[Rule]:
    rules = [Rule(name, "not_null", f"`{name}` IS NULL")]
    if name == "option_kind":
        rules.append(Rule(name, "call_or_put", _INVALID_KIND_SQL))
    return rules


RULES = tuple(rule for name in TICK_COLUMNS for rule in _rules_for_column(name))


def is_valid() -> Column:
    """Return whether the row satisfies all constraints. The result is never null."""
    return ~F.expr(" OR ".join(rule.broken for rule in RULES))


def violation_mask() -> Column:
    """Return a bitmask of the violated rules in ``RULES`` order, or 0 for a valid row.

    Reports shuffle and aggregate this single value instead of all 35 columns.
    """
    bits = (f"if({rule.broken}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES))
    return F.expr(" | ".join(bits))


def invalid_column_names(mask: Column) -> Column:
    """Decode a violation mask into comma-separated column names, in schema order."""
    names = F.split(F.lit(",".join(rule.column for rule in RULES)), ",")
    return F.array_join(F.filter(names, lambda _, bit: F.getbit(mask, bit) == 1), ",")


def bad_columns(subset: Collection[str] = TICK_COLUMNS) -> Column:
    """Return the comma-separated names of the invalid columns in ``subset``, in schema order."""
    names = (
        f"if({rule.broken}, '{rule.column}', NULL)"
        for rule in RULES
        if rule.column in subset
    )
    return F.expr(f"concat_ws(',', {', '.join(names)})")


def violation_reason() -> Column:
    """Return the reason the row fails validation, or null if it is valid."""
    return F.when(~is_valid(), F.concat(F.lit(VIOLATION_PREFIX), bad_columns()))


def has_invalid_kind() -> Column:
    """Return whether ``option_kind`` is non-null and neither a call nor a put."""
    return F.expr(_INVALID_KIND_SQL)


def find_null_violation(df: DataFrame) -> str | None:
    """Return the violation reason for one row containing a null, or ``None`` if there is none.

    Parquet null-count statistics let the scan skip the data in files without nulls.
    """
    has_null = " OR ".join(rule.broken for rule in RULES if rule.name == "not_null")
    return df.where(has_null).agg(F.min(violation_reason())).first()[0]
