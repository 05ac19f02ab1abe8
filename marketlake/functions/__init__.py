"""Reusable column expressions (dates, instrument ids, guarded ratios, windows)."""

from marketlake.functions.columns import (
    BAR_COLUMNS,
    PRICE_COLUMNS,
    TRADING_DAYS,
    TUESDAY,
    WEEKS_PER_YEAR,
    by_ticker,
    clean_symbol,
    full_window,
    instrument_id,
    nan_to_null,
    parse_bar_date,
    ratio_minus_one,
    running,
    safe_div,
    trailing,
    weekday_is,
)

__all__ = [
    "BAR_COLUMNS",
    "PRICE_COLUMNS",
    "TRADING_DAYS",
    "TUESDAY",
    "WEEKS_PER_YEAR",
    "by_ticker",
    "clean_symbol",
    "full_window",
    "instrument_id",
    "nan_to_null",
    "parse_bar_date",
    "ratio_minus_one",
    "running",
    "safe_div",
    "trailing",
    "weekday_is",
]
