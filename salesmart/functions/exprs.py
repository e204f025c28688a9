"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text that reads wholly as a number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
# The e-mail shape the ERP accepts: one '@', no white space (Unicode-aware), a dot somewhere after the '@'.
EMAIL_PATTERN = r"(?U)^[^\s@]+@[^\s@]+\.[^\s@]+\z"
# The order workflow, in order.
ORDER_STATUSES = ["Draft", "Submitted", "Approved", "Shipped", "Closed"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim leading and trailing white space; an empty result becomes NULL."""
    t = F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")
    return F.when(t != "", t)


def number_text(c: str | Column) -> Column:
    """The text when it reads wholly as a number, else NULL."""
    c = col_(c)
    return F.when(c.rlike(NUMBER_PATTERN), c)


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Read a number exactly and round it half-up to ``scale`` places; NULL when not a number or too large."""
    return number_text(c).try_cast(f"decimal({precision},{scale})")


def whole_part(c: str | Column) -> Column:
    """The digits in front of the point with their sign, as decimal(38,0); NULL when not a number."""
    text = number_text(c)
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    scaled = text.try_cast("decimal(38,18)")  # an exponent moves the point
    return F.when(text.rlike("[eE]"), F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled))).otherwise(digits.try_cast("decimal(38,0)"))


def parse_int_truncated(c: str | Column) -> Column:
    """Read a number and truncate it toward zero ('12.9' -> 12, '-3.9' -> -3)."""
    return whole_part(c).try_cast("int")


def parse_whole_long(c: str | Column) -> Column:
    """A bigint when the text reads as a whole number ('17', '+17', '17.0'), else NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.0*)?$"), c.try_cast("decimal(38,12)").try_cast("bigint"))


def parse_bool_true(c: str | Column) -> Column:
    """NULL for NULL, else true exactly when the lower-cased text is 'true'."""
    c = col_(c)
    return F.when(c.isNotNull(), F.lower(c) == "true")


def parse_day_month_year(c: str | Column) -> Column:
    """A date written day/month/year; any other form or an impossible date gives NULL."""
    c = col_(c)
    return F.when(
        c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}$"),
        F.try_to_date(c, "d/M/y"),
    )


def parse_iso_date(c: str | Column) -> Column:
    """An ISO yyyy-mm-dd date; anything else (including impossible dates) gives NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def postal_code(c: str | Column) -> Column:
    """Numeric postal codes lose leading zeros and fractions ('02134' -> '2134'); other text is kept."""
    c = col_(c)
    return F.coalesce(whole_part(c).cast("string"), c)


def normalized(c: str | Column) -> Column:
    """lower(trim(x)) where trim removes spaces only."""
    return F.lower(F.trim(col_(c)))


def md5_joined(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values joined with '|', NULL values left out."""
    return F.md5(F.concat_ws("|", *[col_(c) for c in cols]))


def stable_key(c: str | Column) -> Column:
    """A 60-bit surrogate key from the MD5 of a natural key: the same on every run, no sequence needed."""
    return F.conv(F.substring(F.md5(col_(c).cast("string")), 1, 15), 16, 10).cast("bigint")


def date_key(c: str | Column) -> Column:
    """A date as the integer YYYYMMDD."""
    d = col_(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def is_weekend(c: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(col_(c)).isin(1, 7)


def month_abbrev(c: str | Column) -> Column:
    """English three-letter month name ('Jan'..'Dec')."""
    return F.date_format(col_(c), "MMM")


def ratio_pct(num: Column, den: Column, digits: int = 1) -> Column:
    """round(num / den * 100, digits) when den > 0, else 0."""
    return F.when(den > 0, F.round(num.cast("double") / den.cast("double") * 100, digits)).otherwise(F.lit(0.0))


def change_pct(cur: Column, prev: Column, digits: int = 1) -> Column:
    """round((cur - prev) / abs(prev) * 100, digits); NULL when prev is 0 or NULL."""
    cur, prev = cur.cast("double"), prev.cast("double")
    return F.when(prev != 0, F.round((cur - prev) / F.abs(prev) * 100, digits))


def stock_badge(qty: Column) -> Column:
    """Stock level badge: danger below 10, warning below 50, else success."""
    return F.when(qty < 10, "danger").when(qty < 50, "warning").otherwise("success")


def rule_list(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds (a NULL condition does not hold)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
