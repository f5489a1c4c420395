"""Check flags as Spark ``Column`` expressions.

Each function returns an integer flag: 1 when the row fails the check, 0 when
it passes.  All of them are built-in expressions, so a whole suite of checks
stays inside whole-stage code generation and never calls Python per row.

How each check treats edge values (kept on purpose):

=========  ======  ======  ======  ======  =========
value      null    length  values  format  reference
=========  ======  ======  ======  ======  =========
NULL       1       0       0       1       1
``''``     1       1       1       1       1
``' '``    0       by len  1       by re   1
=========  ======  ======  ======  ======  =========
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ..rules import INTEGER_RANGES, parse_type



def ONE() -> Column:
    return F.lit(1)


def ZERO() -> Column:
    return F.lit(0)


def OFF() -> Column:
    """Flag of a check that is switched off."""
    return F.lit(None).cast("int")


def column(name: str) -> Column:
    """A source column by name; a dotted path reaches a struct field."""
    return F.col(name)


def as_text(c: Column) -> Column:
    """The value as text, as the checks and the failing-row labels see it."""
    return c.cast("string")


def row_key_text(columns: Sequence[str]) -> Column:
    """Row-key label: the key values as text joined by ``~``, NULL parts left out."""
    if not columns:
        return F.lit("")
    return F.concat_ws("~", *[as_text(column(c)) for c in columns])


def null_flag(c: Column, data_type: DataType | None = None) -> Column:
    """Fails NULL, and on text columns the empty string; blanks pass."""
    if data_type is None or isinstance(data_type, StringType):
        return F.when(c.isNull() | (c == F.lit("")), ONE()).otherwise(ZERO())
    return F.when(c.isNull(), ONE()).otherwise(ZERO())


def length_flag(c: Column, low: int, high: int) -> Column:
    """Fails a character length outside inclusive ``[low, high]``; NULL passes."""
    n = F.length(as_text(c))
    return F.when((n < F.lit(low)) | (n > F.lit(high)), ONE()).otherwise(ZERO())


def values_flag(c: Column, literals: Sequence[str]) -> Column:
    """Fails a value equal to no list member; exact comparison; NULL passes."""
    members = [F.expr(token) for token in literals]
    return F.when(c.isin(*members), ZERO()).when(c.isNull(), ZERO()).otherwise(ONE())


def format_flag(c: Column, pattern: str) -> Column:
    """Passes when the Java regex matches somewhere in the text; NULL fails."""
    return F.when(as_text(c).rlike(pattern), ZERO()).otherwise(ONE())


def converts(c: Column, type_name: str) -> Column:
    """True when the value's text converts to the type (NULL for NULL input).

    Integer types accept blanks around an optional sign and ASCII digits, and
    the value must fit the type.  Other types follow Spark's ``try_cast``.
    """
    target = parse_type(type_name)
    text = as_text(c)
    if target in INTEGER_RANGES:
        trimmed = F.trim(text)
        # Compared as decimals: Spark raises and catches an error for every value that an integer type can't hold.
        low, high = (F.lit(str(bound)).cast("decimal(38,0)") for bound in INTEGER_RANGES[target])
        fits = F.coalesce(trimmed.try_cast("decimal(38,0)").between(low, high), F.lit(False))
        return trimmed.rlike(r"^[+-]?[0-9]+\z") & fits
    return text.try_cast(target).isNotNull()


def type_flag(c: Column, type_name: str) -> Column:
    """Fails a non-NULL value whose text does not convert to ``type_name``."""
    return F.when(c.isNull(), ZERO()).when(converts(c, type_name), ZERO()).otherwise(ONE())


def custom_flag(predicate: str | Column) -> Column:
    """Fails rows where the predicate is false; NULL passes, as in SQL CHECK."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.when(~cond, ONE()).otherwise(ZERO())


def reference_flag(hit: Column) -> Column:
    """Fails rows whose value found no lookup row (``hit`` is NULL)."""
    return F.when(hit.isNull(), ONE()).otherwise(ZERO())


def duplicate_flag(hit: Column) -> Column:
    """Fails rows whose key is held by two or more rows (``hit`` is not NULL)."""
    return F.when(hit.isNull(), ZERO()).otherwise(ONE())
