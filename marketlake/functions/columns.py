"""Column expressions shared by the panel jobs.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so that
it stays inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

# Trading days in a year and weeks in a year, used to annualise.
TRADING_DAYS = 252
WEEKS_PER_YEAR = 52


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that comparisons and aggregates treat it as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that is NULL when either side is NULL or ``b`` is zero."""
    return F.try_divide(col_of(a), col_of(b))


def ratio_minus_one(a: str | Column, b: str | Column) -> Column:
    """Simple return ``a / b - 1``; NULL on a missing input or a zero base."""
    return safe_div(a, b) - F.lit(1.0)


def parse_bar_date(c: str | Column) -> Column:
    """Trading day from ``YYYYMMDD`` or ``YYYY-MM-DD`` text; NULL for any other text."""
    return F.try_to_date(F.regexp_replace(col_of(c), "-", ""), "yyyyMMdd")


def instrument_id(
    sec_type: str = "sec_type",
    symbol: str = "symbol",
    currency: str = "currency",
    con_id: str = "con_id",
    sec_id: str = "sec_id",
) -> Column:
    """Panel ticker of a broker instrument.

    Bonds are ``BOND_<sec_id>``, currency pairs are symbol followed by the quote
    currency (USD when absent), options use the contract id as decimal text and
    everything else uses the symbol as landed.
    """
    st = F.col(sec_type)
    return (
        F.when(st == "BOND", F.concat(F.lit("BOND_"), F.col(sec_id)))
        .when(st == "CASH", F.concat(F.col(symbol), F.coalesce(F.col(currency), F.lit("USD"))))
        .when(st == "OPT", F.col(con_id).cast("string"))
        .otherwise(F.col(symbol))
    )


def clean_symbol(c: str | Column) -> Column:
    """Universe spelling: surrounding white space removed, upper case."""
    return F.upper(F.trim(col_of(c)))


def by_ticker(key: str = "ticker", time: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(time)


def trailing(n: int, key: str = "ticker", time: str = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_ticker(key, time).rowsBetween(-(n - 1), 0)


def running(key: str = "ticker", time: str = "date") -> WindowSpec:
    return by_ticker(key, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_window(agg: Column, value: str | Column, n: int, key: str = "ticker", time: str = "date") -> Column:
    """``agg`` over the trailing ``n`` rows, NULL unless all ``n`` values exist."""
    w = trailing(n, key, time)
    return F.when(F.count(col_of(value)).over(w) == n, agg.over(w))


def weekday_is(c: str | Column, day: int) -> Column:
    """True when the date falls on ``day`` (0 is Monday, 1 is Tuesday)."""
    return F.weekday(col_of(c)) == day


TUESDAY = 1
