"""Column expressions shared by the pipelines.

All of them are built-in Spark SQL functions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: Column | str) -> Column:
    """Sum that treats NULL as 0 and gives 0 for a group with no values."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0))


def sum0_when(cond: Column, c: Column | str) -> Column:
    """Conditional subtotal: sum of ``c`` over rows where ``cond`` holds, else 0."""
    return sum0(F.when(cond, col_of(c)))


def ratio_if_positive(num: Column | str, den: Column | str, scale: float = 1.0,
                      default: Column | None = None) -> Column:
    """``scale * num / den`` when ``den > 0``; otherwise ``default`` (NULL)."""
    n, d = col_of(num), col_of(den)
    value = (F.lit(scale) * n.cast("double")) / d.cast("double") if scale != 1.0 else n.cast("double") / d.cast("double")
    out = F.when(d > 0, value)
    return out.otherwise(default) if default is not None else out


def integer_code(c: Column | str) -> Column:
    """Integer value of a code stored as text ('01001' -> 1001); junk -> NULL."""
    return col_of(c).try_cast("int")


def trim_unicode(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+\z", "")


def strip_suffix(c: Column | str, suffix: str) -> Column:
    """Remove one exact occurrence of ``suffix`` at the very end of the text."""
    quoted = suffix.replace("\\", "\\\\")
    return F.regexp_replace(col_of(c), r"\Q" + quoted + r"\E\z", "")


def soc_major_group(c: Column | str) -> Column:
    """Two-digit occupation group: digits only, left-padded to six, first two."""
    digits = F.regexp_replace(col_of(c), r"[^0-9]", "")
    return F.substring(F.lpad(digits, 6, "0"), 1, 2)


def flag_label(c: Column | str, yes: str, no: str) -> Column:
    """Recode a 0/1 flag: 1 gives ``yes``, any other value ``no``, NULL stays NULL."""
    x = col_of(c)
    return F.when(x == 1, F.lit(yes)).when(x != 1, F.lit(no))


def first_by_order(value: Column | str, order: Column | str) -> Column:
    """The value on the group's earliest row by ``order``, even when NULL."""
    return F.min_by(col_of(value), col_of(order))


def first_non_null_by_order(value: Column | str, order: Column | str) -> Column:
    """The value on the group's earliest row whose value is not NULL."""
    v = col_of(value)
    return F.min_by(v, F.when(v.isNotNull(), col_of(order)))
