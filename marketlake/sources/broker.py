"""Landed broker bar records turned into a daily price panel.

A bar can land many times: overlapping backfill chunks, daily fetches that
overshoot into the previous day, exact repeats and later corrections. The
panel keeps, per instrument and trading day, the landing with the latest
``fetched_at`` (ties go to the larger ``request_id``).

The winner is chosen with ``max_by`` inside a ``groupBy``: Spark combines
repeats map-side before the shuffle, so a bar that landed millions of times
costs one row in the exchange, unlike a ``row_number`` window that would sort
every copy in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import BAR_COLUMNS, instrument_id, nan_to_null, parse_bar_date

PANEL_COLUMNS = ["ticker", "date", "sec_type", *BAR_COLUMNS]


def landings(bars: DataFrame) -> DataFrame:
    """Landed rows with the panel ticker and parsed trading day (NULL where unreadable) added.

    Prices keep NaN here; callers that need NULL semantics convert.
    """
    return bars.select(
        "con_id",
        instrument_id().alias("ticker"),
        parse_bar_date("bar_date").alias("date"),
        "sec_type",
        *BAR_COLUMNS,
        "request_id",
        "fetched_at",
    )


def dated_landings(bars: DataFrame) -> DataFrame:
    """The landings whose trading day can be read; ``quality.unreadable_date_findings`` reports the others."""
    return landings(bars).filter(F.col("date").isNotNull())


def landing_order(tie_break: list[str]) -> Column:
    """Order of landings: later ``fetched_at``, then larger ``request_id``, then the values.

    Landings equal in stamp are repeats in well-formed data; when they are not,
    the values break the tie (present beats missing, larger beats smaller) so
    that the winner never depends on row order and a recomputed task after an
    executor loss picks the same row.
    """
    ties = [nan_to_null(c).alias(c) if c in BAR_COLUMNS else F.col(c) for c in tie_break]
    return F.struct(F.col("fetched_at"), F.col("request_id"), *ties)


def latest_landing(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per ``keys``, the ``values`` of the latest landing (see :func:`landing_order`)."""
    tie_break = [c for c in [*BAR_COLUMNS, *values] if c not in ("fetched_at", "request_id")]
    tie_break = list(dict.fromkeys(c for c in tie_break if c in df.columns))
    winner = F.max_by(F.struct(*values), landing_order(tie_break)).alias("w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"w.{v}").alias(v) for v in values])


def landed_between(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Landings that may belong to the days from ``start`` to ``end``, told from the text of ``bar_date``.

    A coarse filter that Parquet can apply for both spellings: of one day,
    ``2024-07-31`` sorts before ``20240731``. Some other days of the bounds'
    years pass too, so parsed dates still need filtering.
    """
    if start is not None:
        bars = bars.filter(F.col("bar_date") >= str(start)[:10])
    if end is not None:
        bars = bars.filter(F.col("bar_date") <= str(end)[:10].replace("-", ""))
    return bars


def normalize_broker_bars(bars: DataFrame, tickers: DataFrame | None = None, by_ticker: bool | int = False) -> DataFrame:
    """One bar per (ticker, date): the latest landing, NaN prices as NULL.

    With ``tickers`` (column ``ticker``), landings of other instruments are
    dropped before the landings are shuffled. ``by_ticker`` partitions the panel
    by ticker, for windows over an instrument's days: its landings are shuffled
    once, repeats included, and the panel isn't shuffled again. A number makes so many partitions.

    Columns: ticker, date, sec_type, open, high, low, close, volume.
    """
    landed = dated_landings(bars)
    if tickers is not None:
        landed = landed.join(tickers, "ticker", "left_semi")
    if by_ticker:
        count = [] if by_ticker is True else [by_ticker]
        landed = landed.drop("con_id").repartition(*count, "ticker")
    # The order of landings holds all values of the panel, so they travel once.
    latest = F.max(landing_order([*BAR_COLUMNS, "sec_type"])).alias("w")
    return landed.groupBy("ticker", "date").agg(latest).select("ticker", "date", "w.sec_type", *[f"w.{c}" for c in BAR_COLUMNS])


def normalize_intraday_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, bar_size, bar_time): the latest landing, so a bar landed unfinished yields to its finished one.

    Columns: ticker, bar_size, bar_time, open, high, low, close, volume.
    """
    pair = F.concat("symbol", F.coalesce("currency", F.lit("USD")))
    landed = bars.withColumn("ticker", F.when(F.col("sec_type") == "CASH", pair).otherwise(F.col("symbol")))
    keys = ["ticker", "bar_size", "bar_time"]
    return latest_landing(landed, keys, BAR_COLUMNS).select(*keys, *[nan_to_null(c).alias(c) for c in BAR_COLUMNS])


def instrument_ids(bars: DataFrame) -> DataFrame:
    """One row per broker contract: its panel ticker and the span of its bars.

    ``sec_type`` and ``ticker`` come from the contract's latest landing;
    ``n_bars`` counts distinct trading days whatever the prices.
    """
    rows = landings(bars)
    return rows.groupBy("con_id").agg(
        F.max_by(F.struct("sec_type", "ticker"), landing_order([*BAR_COLUMNS, "sec_type", "ticker"])).alias("w"),
        F.countDistinct("date").alias("n_bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "con_id",
        F.col("w.sec_type").alias("sec_type"),
        F.col("w.ticker").alias("ticker"),
        "n_bars",
        "first_date",
        "last_date",
    )


def conflicting_bars(bars: DataFrame) -> DataFrame:
    """Instrument days whose landings disagree on the bar values.

    A version is a distinct (open, high, low, close, volume); NULL equals NULL
    and NaN equals NaN, as in Spark's grouping. Repeated copies are combined
    map-side by the distinct aggregation before the shuffle.
    """
    rows = dated_landings(bars)
    version = F.struct(*BAR_COLUMNS)
    out = rows.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count_distinct(version).alias("n_versions"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return out.filter(F.col("n_versions") > 1)
