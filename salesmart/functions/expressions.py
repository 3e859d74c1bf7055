"""Column expressions used across the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as decimals and converted to a double only for output. Summing
# doubles would make totals depend on the order in which partitions are combined;
# decimal sums do not. Eighteen decimals keep amounts far below a cent whole, and twenty
# digits before the point leave room for any total.
MONEY_TYPE = "decimal(38,18)"

# Text that is a decimal number; Spark's own cast also takes a type suffix, as in "12d".
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Leading or trailing Unicode space separators (no-break space included; tabs are
# not space separators and stay).
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space separators, keeping tabs and inner spaces."""
    return F.regexp_replace(col(c), _EDGE_SPACES, "")


def round2(c: str | Column) -> Column:
    """Round a double to 2 decimals, halves away from zero, without negative zero."""
    x = col(c)
    return F.signum(x) * F.floor(F.abs(x) * 100 + 0.5) / 100 + 0.0


def money_units(c: str | Column) -> Column:
    """A money amount in the type that sums exactly."""
    return col(c).cast(MONEY_TYPE)


def units_to_money(c: str | Column) -> Column:
    """Turn an exact sum back into a double amount."""
    return col(c).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact, order-independent sum of a money column; null over no rows."""
    return units_to_money(F.sum(money_units(c)))


def checked(raw: str | Column, parsed: Column, what: str) -> Column:
    """`parsed`, failing the job when non-null text in `raw` did not parse."""
    raw = col(raw)
    message = F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_long(raw: str | Column, what: str = "integer") -> Column:
    return checked(raw, col(raw).try_cast("bigint"), what)


def parse_double(raw: str | Column, what: str = "number") -> Column:
    return checked(raw, F.when(col(raw).rlike(_NUMBER), col(raw).try_cast("double")), what)


ISO_DATE = "yyyy-MM-dd"


def parse_iso_date(raw: str | Column, what: str = "date", date_format: str = ISO_DATE) -> Column:
    """A date from text in ``date_format`` (ISO by default), failing on bad text."""
    return checked(raw, F.try_to_date(col(raw), date_format), what)


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: str | Column) -> Column:
    """The date of a yyyymmdd key."""
    k = col(k)
    return F.make_date(F.floor(k / 10000), F.floor(k / 100) % 100, k % 100)


def key_to_month(k: str | Column) -> Column:
    """First day of the month of a yyyymmdd key."""
    k = col(k)
    return F.make_date(F.floor(k / 10000), F.floor(k / 100) % 100, F.lit(1))


def key_year(k: str | Column) -> Column:
    return F.floor(col(k) / 10000).cast("long")


def month_start(d: str | Column) -> Column:
    """First day of the month, as a date (not a timestamp)."""
    return F.trunc(col(d), "month")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one month start to another."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("long")


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous * 100, rounded; null without a non-zero previous."""
    cur, prev = col(current), col(previous)
    return F.when(prev.isNotNull() & (prev != 0), round2((cur - prev) / prev * 100))


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, rounded; null when the whole is zero."""
    p, w = col(part), col(whole)
    return F.when(w != 0, round2(p * 100 / w))


def day_delay(later_key: str | Column, earlier_key: str | Column) -> Column:
    """Signed days between two yyyymmdd keys."""
    return F.datediff(key_to_date(later_key), key_to_date(earlier_key)).cast("long")
