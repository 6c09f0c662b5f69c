"""Null-safe scalar expressions used by the cleaning and feature steps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. Division never raises under ANSI
mode and never yields infinity, which MLlib learners reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str | Column) -> Column:
    return F.col(f"`{name}`") if isinstance(name, str) else name


def safe_ratio(numerator, denominator) -> Column:
    """``a / b`` as double; a null operand or a zero denominator gives null."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def capped_ratio(numerator, denominator, cap: float) -> Column:
    """``a / b`` where a positive numerator over zero gives ``cap``.

    Zero or negative over zero and null operands give null; large finite
    quotients are kept as they are.
    """
    a, b = col(numerator).cast("double"), col(denominator).cast("double")
    return F.when((b == 0) & (a > 0), F.lit(float(cap))).otherwise(F.try_divide(a, b))


def difference(a, b) -> Column:
    """``a - b`` as double; null when either side is null."""
    return (col(a).cast("double") - col(b).cast("double"))


def positive_part(x) -> Column:
    """``x`` when positive, else 0; a null ``x`` also gives 0."""
    c = col(x).cast("double")
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def floor_at(x, floor: float = 0) -> Column:
    """Raise values below ``floor`` to ``floor``; null stays null."""
    c = col(x)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def null_outside(x, low: float | None = None, high: float | None = None) -> Column:
    """Blank values strictly below ``low`` or strictly above ``high``."""
    c = col(x)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return F.when(cond, F.lit(None)).otherwise(c)


def null_if_equal(x, sentinel) -> Column:
    """Turn one magic value into null; other values are unchanged."""
    return F.nullif(col(x), F.lit(sentinel))


def recode(x, old, new) -> Column:
    """Replace one invalid code by a valid one; null stays null."""
    c = col(x)
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def as_category(x) -> Column:
    """Integer code as category text: decimal digits, no padding or fraction."""
    return col(x).cast("long").cast("string")


def seeded_hash(key, seed: int = 42) -> Column:
    """Reproducible 32-bit hash of ``'<seed>:<key>'``: the first 8 hex digits of its MD5.

    The value depends only on the seed and the key, never on partitioning or
    row order, and DuckDB computes the same number.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
