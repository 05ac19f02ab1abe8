"""Data-quality checks that return findings as rows.

A finding is ``(check, severity, ticker, column_name, n)``; unused fields are
NULL. Per-ticker measures come from one aggregate per ticker over the checked
rows (a ticker's rows are bounded by its trading days), and global counts are
sums over that small table, so a check never sorts the whole input in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import BAR_COLUMNS, PRICE_COLUMNS, by_ticker, running
from marketlake.operators.cleaning import as_date

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
FINDING_COLUMNS = [f.name for f in FINDING_SCHEMA.fields]
OUTLIER_MOVE = 0.5


def _finding(df: DataFrame, check: str, severity: str | Column, ticker=None, column_name=None, n=None) -> DataFrame:
    def as_col(v, t):
        if v is None:
            return F.lit(None).cast(t)
        return v.cast(t) if isinstance(v, Column) else F.lit(v).cast(t)

    sev = severity if isinstance(severity, Column) else F.lit(severity)
    return df.select(
        F.lit(check).alias("check"),
        sev.alias("severity"),
        as_col(ticker, "string").alias("ticker"),
        as_col(column_name, "string").alias("column_name"),
        as_col(n, "bigint").alias("n"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def empty_finding(spark) -> DataFrame:
    return spark.createDataFrame([("empty", "critical", None, None, None)], FINDING_SCHEMA)


def duplicate_findings(rows: DataFrame, key: str = "ticker") -> DataFrame:
    """Per ticker, extra copies of rows equal in date and all five bar values."""
    copies = rows.groupBy(key, "date", *BAR_COLUMNS).count()
    per = copies.groupBy(key).agg(F.sum(F.col("count") - 1).alias("n")).filter(F.col("n") > 0)
    return _finding(per, "duplicate", "warning", ticker=F.col(key), n=F.col("n"))


def unreadable_date_findings(landed: DataFrame, key: str = "ticker") -> DataFrame:
    """Per ticker, landings whose trading day is missing or malformed, and which no panel therefore holds."""
    per = landed.filter(F.col("date").isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return _finding(per, "unreadable_date", "warning", ticker=F.col(key), column_name="bar_date", n=F.col("n"))


def negative_price_findings(stats: DataFrame) -> DataFrame:
    """One warning per price column holding a value below zero (zero passes)."""
    totals = stats.agg(*[F.sum(f"neg_{c}").alias(c) for c in PRICE_COLUMNS])
    stacked = totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in PRICE_COLUMNS])).alias("s")
    ).select("s.c", "s.n")
    return _finding(stacked.filter(F.col("n") > 0), "negative_price", "warning", column_name=F.col("c"), n=F.col("n"))


def _ticker_stats(rows: DataFrame, key: str = "ticker") -> DataFrame:
    """One row per ticker: close count, any-price count, negative counts and outlier moves."""
    filled = F.last("close", ignorenulls=True).over(running(key))
    with_fill = rows.select("*", filled.alias("_fclose"))
    prev = F.lag("_fclose").over(by_ticker(key))
    move = F.abs(F.try_divide(F.col("_fclose"), prev) - 1) > OUTLIER_MOVE
    with_move = with_fill.select("*", F.coalesce(move, F.lit(False)).alias("_outlier"))
    return with_move.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("close").alias("n_close"),
        F.count(F.coalesce(*[F.col(c) for c in PRICE_COLUMNS])).alias("n_priced"),
        F.count_if("_outlier").alias("n_outlier"),
        *[F.count_if(F.col(c) < 0).alias(f"neg_{c}") for c in PRICE_COLUMNS],
    )


def validate_backfill(rows: DataFrame, expected: DataFrame, key: str = "ticker") -> DataFrame:
    """Findings on a stitched history before cleaning.

    ``rows`` are the panel rows of expected tickers in the backfill range and
    ``expected`` holds one column ``ticker``. No rows gives only the critical
    ``empty`` finding; otherwise warnings for missing tickers, negative
    prices, all-null tickers, low close coverage (under half the median),
    repeated rows and moves over 50% on forward-filled closes.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        return empty_finding(spark)
    stats = _ticker_stats(rows, key)
    present = rows.select(key).distinct()
    missing = expected.select(F.col("ticker").alias(key)).distinct().join(present, key, "left_anti")
    median = stats.agg(F.median("n_close")).scalar()
    parts = [
        _finding(missing, "missing_ticker", "warning", ticker=F.col(key)),
        negative_price_findings(stats),
        _finding(stats.filter(F.col("n_priced") == 0), "all_null_ticker", "warning", ticker=F.col(key)),
        _finding(
            stats.filter(F.col("n_close") < F.lit(0.5) * median),
            "low_coverage",
            "warning",
            ticker=F.col(key),
            n=F.col("n_close"),
        ),
        duplicate_findings(rows, key),
        _finding(stats.filter(F.col("n_outlier") > 0), "outlier", "warning", ticker=F.col(key), n=F.col("n_outlier")),
    ]
    return _union(parts)


def coverage_severity(n: Column, expected: Column, legacy_boundary: bool = False) -> Column:
    """ok above 95% of the expected tickers, warning above 80%, else critical.

    Compared in integers (``100 n > 95 e``) so exactly 95% is a warning.
    ``legacy_boundary=True`` makes exactly 95% critical, matching strict tests
    on both sides of the warning band.
    """
    ok = F.lit(100) * n > F.lit(95) * expected
    warn = F.lit(100) * n > F.lit(80) * expected
    if legacy_boundary:
        warn = warn & (F.lit(100) * n < F.lit(95) * expected)
    return F.when(ok, "ok").when(warn, "warning").otherwise("critical")


def validate_daily(rows: DataFrame, expected: DataFrame, as_of=None, key: str = "ticker") -> DataFrame:
    """Findings on the newly fetched rows of a daily run.

    Ticker coverage against the expected list, negative prices, rows with
    all four prices missing, repeated rows and, when ``as_of`` is given, a
    critical finding if no row carries that date.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        return empty_finding(spark)
    e = expected.select("ticker").distinct().agg(F.count(F.lit(1))).scalar()
    all_null = F.coalesce(*[F.col(c) for c in PRICE_COLUMNS]).isNull()
    agg_cols = [
        F.count_distinct(key).alias("n_tickers"),
        F.count_if(all_null).alias("n_all_null"),
        *[F.count_if(F.col(c) < 0).alias(c) for c in PRICE_COLUMNS],
    ]
    if as_of is not None:
        agg_cols.append(F.bool_or(F.col("date") == as_date(as_of)).alias("has_as_of"))
    totals = rows.agg(*agg_cols)
    neg = totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in PRICE_COLUMNS])).alias("s")
    ).select("s.c", "s.n")
    parts = [
        _finding(totals, "ticker_coverage", coverage_severity(F.col("n_tickers"), e), n=F.col("n_tickers")),
        _finding(neg.filter(F.col("n") > 0), "negative_price", "warning", column_name=F.col("c"), n=F.col("n")),
        _finding(totals.filter(F.col("n_all_null") > 0), "all_null_rows", "warning", n=F.col("n_all_null")),
        duplicate_findings(rows, key),
    ]
    if as_of is not None:
        parts.append(_finding(totals.filter(~F.col("has_as_of")), "expected_date", "critical"))
    return _union(parts)


def has_critical(findings: DataFrame) -> bool:
    """True when any finding is critical (one small action)."""
    return not findings.filter(F.col("severity") == "critical").isEmpty()


def strict_rules() -> list[tuple[str, Column]]:
    """The strict price rules in the order they are reported."""
    return [
        ("non_positive_open", F.col("open") <= 0),
        ("non_positive_high", F.col("high") <= 0),
        ("non_positive_low", F.col("low") <= 0),
        ("non_positive_close", F.col("close") <= 0),
        ("high_below_low", F.col("high") < F.col("low")),
    ]


def validate_strict(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """Pass or fail per ticker on strict price rules, naming the first rule broken.

    Rules in order: open, high, low and close must be positive, then high must
    not be below low. Missing values never break a rule; ``n_null_rows``
    counts rows with any of the five bar values missing. Date order is not
    checked.
    """
    rules = strict_rules()
    per = panel.groupBy(key).agg(
        *[F.bool_or(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules],
        F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in BAR_COLUMNS])).alias("n_null_rows"),
    )
    first, *rest = [name for name, _ in rules]
    failure = reduce(lambda acc, name: acc.when(F.col(name), name), rest, F.when(F.col(first), first))
    return per.select(
        key,
        failure.isNull().alias("passed"),
        failure.alias("failure"),
        "n_null_rows",
    )


def validate_time_range(
    panel: DataFrame,
    expected_start="2020-01-02",
    expected_end="2025-12-31",
    min_coverage: float = 0.9,
    key: str = "ticker",
) -> DataFrame:
    """Whether each ticker has enough rows for the expected range.

    ``coverage = rows / (calendar days in range * 252 / 365)``, counting every
    row of the ticker whether inside the range or not.
    """
    days = F.datediff(as_date(expected_end), as_date(expected_start))
    expected_days = days * F.lit(252.0) / F.lit(365.0)
    per = panel.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    cov = F.try_divide(F.col("n_rows"), expected_days)
    return per.select(key, "n_rows", cov.alias("coverage"), (cov >= min_coverage).alias("passed"))


def per_day_findings(rows: DataFrame, expected: DataFrame, key: str = "ticker") -> DataFrame:
    """Daily-run findings for every trading day at once, tagged with the day.

    For day ``d`` this equals :func:`validate_daily` over the rows dated ``d``
    with ``d`` as the expected date: the checks are grouped by date instead of
    run once per day.
    """
    e = expected.select("ticker").distinct().agg(F.count(F.lit(1))).scalar()
    all_null = F.coalesce(*[F.col(c) for c in PRICE_COLUMNS]).isNull()
    totals = rows.groupBy("date").agg(
        F.count_distinct(key).alias("n_tickers"),
        F.count_if(all_null).alias("n_all_null"),
        *[F.count_if(F.col(c) < 0).alias(c) for c in PRICE_COLUMNS],
    )
    neg = totals.select(
        "date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in PRICE_COLUMNS])).alias("s"),
    ).select("date", "s.c", "s.n")
    copies = rows.groupBy(key, "date", *BAR_COLUMNS).count()
    dups = copies.groupBy(key, "date").agg(F.sum(F.col("count") - 1).alias("n")).filter(F.col("n") > 0)

    parts = [
        totals.select(
            "date",
            F.lit("ticker_coverage").alias("check"),
            coverage_severity(F.col("n_tickers"), F.lit(e)).alias("severity"),
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("n_tickers").cast("bigint").alias("n"),
        ),
        neg.filter(F.col("n") > 0).select(
            "date",
            F.lit("negative_price").alias("check"),
            F.lit("warning").alias("severity"),
            F.lit(None).cast("string").alias("ticker"),
            F.col("c").alias("column_name"),
            F.col("n").cast("bigint").alias("n"),
        ),
        totals.filter(F.col("n_all_null") > 0).select(
            "date",
            F.lit("all_null_rows").alias("check"),
            F.lit("warning").alias("severity"),
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("n_all_null").cast("bigint").alias("n"),
        ),
        dups.select(
            "date",
            F.lit("duplicate").alias("check"),
            F.lit("warning").alias("severity"),
            F.col(key).alias("ticker"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("n").cast("bigint").alias("n"),
        ),
    ]
    return _union(parts)


def refetch_ranges(panel: DataFrame) -> DataFrame:
    """Trading days that a ticker misses within its span, or has without a close, as ranges to fetch again.

    A trading day is one on which more than half of the tickers whose span
    includes it have a row. Days are numbered, so that a range holds all missing days without a priced one
    between them. ``panel`` (ticker, date, close) has each ticker and date once.
    """
    spans = panel.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    # Tables with one row per date are bounded by the calendar.
    until, before = (Window.orderBy("date").rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    rows = panel.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    starts = spans.groupBy(F.col("first").alias("date")).agg(F.count(F.lit(1)).alias("starts"))
    ends = spans.groupBy(F.col("last").alias("date")).agg(F.count(F.lit(1)).alias("ends"))
    dates = rows.join(starts, "date", "left").join(ends, "date", "left")
    running_now = F.sum(F.coalesce("starts", F.lit(0))).over(until) - F.coalesce(F.sum(F.coalesce("ends", F.lit(0))).over(before), F.lit(0))
    dates = dates.withColumn("trading", F.lit(2) * F.col("rows") > running_now)
    dates = dates.select("date", "trading", F.sum(F.col("trading").cast("int")).over(until).alias("day"))
    numbered = panel.join(F.broadcast(dates), "date").filter("trading").select("ticker", "day", F.col("close").isNotNull().alias("priced"))
    # A priced day on either side of the span closes the ranges at its ends.
    edges = spans.join(F.broadcast(dates.select(F.col("date").alias("first"), (F.col("day") - F.col("trading").cast("int")).alias("low"))), "first")
    edges = edges.join(F.broadcast(dates.select(F.col("date").alias("last"), (F.col("day") + 1).alias("high"))), "last")
    edges = edges.select("ticker", F.explode(F.array("low", "high")).alias("day"), F.lit(True).alias("priced"))
    w = Window.partitionBy("ticker").orderBy("day")
    marked = numbered.unionByName(edges).select(
        "ticker",
        "day",
        "priced",
        F.last(F.when(F.col("priced"), F.col("day")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("since"),
        F.count_if(~F.col("priced")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("unpriced"),
    )
    gaps = marked.filter("priced").withColumn("n_unpriced", F.col("unpriced") - F.lag("unpriced", 1, 0).over(w)).filter("day - since > 1")
    day_dates = dates.filter("trading").select("day", "date")
    first, last = (F.broadcast(day_dates.select(F.col("day").alias(f"{c}_day"), F.col("date").alias(f"{c}_missing"))) for c in ("first", "last"))
    return (
        gaps.withColumns({"first_day": F.col("since") + 1, "last_day": F.col("day") - 1})
        .join(first, "first_day")
        .join(last, "last_day")
        .select("ticker", "first_missing", "last_missing", (F.col("day") - F.col("since") - 1 - F.col("n_unpriced")).alias("n_absent"), "n_unpriced")
    )
