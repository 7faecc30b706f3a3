"""Column expressions for raw sheet text: missing cells and whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytocohort.schema import MISSING_TOKENS

# A whole number as a sheet writes it: optional '-', digits, then optionally
# '.' followed only by zeros ("57.0" is 57).  \z also refuses a line break at the end.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(\.0*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The tokens as a SQL list: a named column is tested with one SQL
# expression, instead of one literal Column per token built on the driver.
_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def is_token(c: Column | str) -> Column:
    """True when the cell holds one of the missing-value tokens (never NULL)."""
    if isinstance(c, str):
        return F.expr(f"coalesce(`{c}` IN ({_TOKENS_SQL}), false)")
    return F.coalesce(c.isin(*MISSING_TOKENS), F.lit(False))


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or a missing-value token."""
    if isinstance(c, str):
        return F.expr(f"(`{c}` IS NULL OR coalesce(`{c}` IN ({_TOKENS_SQL}), false))")
    return c.isNull() | is_token(c)


def clean(c: Column | str) -> Column:
    """The cell text, or NULL when it is missing."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN `{c}` IS NULL OR `{c}` IN ({_TOKENS_SQL}) THEN NULL ELSE `{c}` END")
    return F.when(~is_missing(c), c)


def is_whole(c: Column | str) -> Column:
    """True when the (present) text is a whole number that fits a long."""
    c = _col(c)
    return F.coalesce(c.rlike(WHOLE_NUMBER_PATTERN) & whole_value(c).isNotNull(), F.lit(False))


def whole_value(c: Column | str) -> Column:
    """The whole-number value of the text as a long, NULL when it is not one."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^(-?[0-9]+)(\.0*)?\z", 1)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def is_not_whole(c: Column | str) -> Column:
    """True when the cell is present but not a whole number."""
    return ~is_missing(c) & ~is_whole(c)
