"""Vendor files, security-file extracts, macro series, universes and constituents.

Each reader turns a landed table into the shape the jobs use. Dimension
tables (universes, constituent lists) are joined without a hint: Spark
broadcasts them while their size in bytes allows and shuffles beyond that.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import clean_symbol, nan_to_null
from marketlake.operators.cleaning import as_date

VENDOR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
CRSP_COLUMNS = ["permno", "date", "shrcd", "exchcd", "siccd", "ticker", "comnam", "prc", "vol", "ret", "dlret", "shrout"]
MAIN_EXCHANGES = [1, 2, 3]
# Share codes of common shares.
COMMON_SHARES = [10, 11]
# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


# ---------------------------------------------------------------- vendor files


def vendor_panel(vendor: DataFrame, tickers=None, start="2023-01-01", end="2026-01-01") -> DataFrame:
    """Stack per-symbol vendor files into one panel.

    The ticker is the file name without its final ``.csv``; ``start`` is
    inclusive and ``end`` exclusive. Rows whose values are all missing are
    kept; NaN becomes NULL. A requested ticker without rows adds nothing.
    """
    df = vendor.select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("ticker"),
        "date",
        *[nan_to_null(c).alias(c) for c in VENDOR_VALUES],
    )
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= as_date(start))
    if end is not None:
        cond = cond & (F.col("date") < as_date(end))
    df = df.filter(cond)
    if tickers is not None:
        df = df.filter(F.col("ticker").isin(list(tickers)))
    return df


# ---------------------------------------------------------------- security-file extracts


# Columns of a security-file CSV extract as delivered (upper-case headers), and their types after reading.
CRSP_CSV_TYPES = {
    "PERMNO": "bigint",
    "date": "string",
    "SHRCD": "bigint",
    "EXCHCD": "bigint",
    "SICCD": "string",
    "TICKER": "string",
    "COMNAM": "string",
    "PRC": "double",
    "VOL": "double",
    "RET": "string",
    "DLRET": "string",
    "SHROUT": "double",
}


def read_security_csv(spark, paths: list[str]) -> DataFrame:
    """Stack security-file CSV extracts into the landed table shape.

    Every file has its own order of columns: they are found by the names in its
    header, others are ignored, and files are stacked by name with all repeats.
    Empty fields are NULL. Quoted text may hold line breaks. A file that lacks a column raises ``ValueError`` before any row is read.
    """
    stacked = None
    for path in paths:
        raw = spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
        found = {c.lower(): c for c in raw.columns}
        missing = [name for name in CRSP_CSV_TYPES if name.lower() not in found]
        if missing:
            raise ValueError(f"{path} lacks the columns {missing}")
        picked = [F.nullif(F.col(f"`{found[n.lower()]}`"), F.lit("")).cast(t).alias(n.lower()) for n, t in CRSP_CSV_TYPES.items()]
        rows = raw.select(*picked, F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    if stacked is None:
        raise ValueError("no files to read")
    return stacked


def numeric_text(c: str):
    """The trimmed text as a double when it reads as a decimal number, else NULL."""
    t = F.trim(F.col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def crsp_clean(raw: DataFrame, *also: str) -> DataFrame:
    """Clean the stacked extracts and keep the main exchanges (1, 2, 3).

    Repeats across extracts stay; ``prc`` becomes its absolute value (negative
    marks a bid/ask midpoint); letter codes in ``ret``, ``dlret`` and ``siccd``
    become NULL; ``siccd`` is a whole number. ``shrcd`` is kept, not filtered.
    Columns named in ``also`` are kept as they are.
    """
    df = raw.filter(F.col("exchcd").isin(MAIN_EXCHANGES))
    return df.select(
        "permno",
        F.to_date("date", "yyyy-MM-dd").alias("date"),
        "shrcd",
        "exchcd",
        numeric_text("siccd").cast("bigint").alias("siccd"),
        "ticker",
        "comnam",
        F.abs("prc").alias("prc"),
        "vol",
        numeric_text("ret").alias("ret"),
        numeric_text("dlret").alias("dlret"),
        "shrout",
        *also,
    )


def latest_extract(raw: DataFrame, *columns: str) -> DataFrame:
    """permno, date and ``columns`` of the cleaned rows; of extracts that overlap, the one with the largest file name counts."""
    row = raw.groupBy("permno", "date").agg(F.max(F.struct("file_name", *columns)).alias("row"))
    return row.select("permno", "date", *[F.col(f"row.{c}").alias(c) for c in columns])


def common_share_returns(raw: DataFrame, *also: str) -> DataFrame:
    """permno, date and ret, delisting return included, of the common shares on the main exchanges.

    A missing return or delisting return counts as zero. Columns named in ``also`` are kept.
    """
    shares = crsp_clean(raw, "file_name").filter(F.col("shrcd").isin(COMMON_SHARES))
    grown = [F.lit(1.0) + F.coalesce(c, F.lit(0.0)) for c in ("ret", "dlret")]
    rows = latest_extract(shares, "ret", "dlret", *also)
    return rows.select("permno", "date", (grown[0] * grown[1] - F.lit(1.0)).alias("ret"), *also)


def market_index(raw: DataFrame) -> DataFrame:
    """Per date: securities, capitalisation-weighted and equal-weighted return of common shares, and the index level.

    A security weighs what it was worth on its previous row; without a positive worth it is left out.
    """
    before = Window.partitionBy("permno").orderBy("date")
    shares = common_share_returns(raw, "prc", "shrout")
    rows = shares.withColumn("cap", F.lag(F.col("prc") * F.col("shrout")).over(before))
    rows = rows.filter((F.col("cap") > 0) & ~F.isnan("cap"))
    per_date = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_securities"),
        (F.sum(F.col("cap") * F.col("ret")) / F.sum("cap")).alias("vw_ret"),
        F.avg("ret").alias("ew_ret"),
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.withColumn("level", F.product(F.lit(1.0) + F.col("vw_ret")).over(so_far))


def ticker_history(raw: DataFrame) -> DataFrame:
    """Every unbroken stretch of days on which a security had a ticker, and whether other securities had it too."""
    ticker = F.upper(F.regexp_replace("ticker", r"^\s+|\s+$", ""))
    rows = latest_extract(crsp_clean(raw, "file_name"), "ticker", "comnam").withColumn("ticker", ticker).filter("ticker <> ''")
    w = Window.partitionBy("permno").orderBy("date")
    changed = (~F.lag("ticker").over(w).eqNullSafe(F.col("ticker"))).cast("int")
    rows = rows.withColumn("changed", changed).withColumn("stretch", F.sum("changed").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    named = F.when(F.col("comnam").isNotNull(), F.struct("date", "comnam"))
    stretches = rows.groupBy("permno", "ticker", "stretch").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max(named)["comnam"].alias("company"),
    )
    owners = stretches.groupBy("ticker").agg((F.min("permno") < F.max("permno")).alias("reused"))
    return stretches.join(owners, "ticker").select("permno", "ticker", "first_date", "last_date", "n_days", "company", "reused")


def non_numeric_codes(raw: DataFrame, columns=("siccd", "ret", "dlret")) -> DataFrame:
    """Values present in numeric text columns that do not read as numbers, with their row counts."""
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in columns])).alias("s")
    ).select("s.column_name", "s.code")
    codes = stacked.filter(F.col("code").isNotNull() & ~F.trim("code").rlike(DECIMAL_PATTERN))
    return codes.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"))


def null_rates(clean: DataFrame, columns=("prc", "ret", "dlret", "vol", "shrout")) -> DataFrame:
    """Percentage of missing values per column, repeated rows counted each time."""
    g = clean.agg(*[(F.avg(F.col(c).isNull().cast("double")) * 100).alias(c) for c in columns])
    return g.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_pct")) for c in columns])).alias("s")
    ).select("s.column_name", "s.null_pct")


def crsp_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct tickers, distinct securities and date span of the cleaned file."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.count_distinct("permno").alias("n_permnos"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


# ---------------------------------------------------------------- macro series


def latest_observations(obs: DataFrame) -> DataFrame:
    """Per (series_id, obs_date) the value of the latest fetch, so revisions replace vintages."""
    return obs.groupBy("series_id", "obs_date").agg(F.max_by("value", F.struct("fetched_at", "value")).alias("value"))


def macro_series(obs: DataFrame, series_ids=None, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Long table ``(date, value, series_id)`` of the requested series and the skipped ids.

    Ids match exactly. Bounds are inclusive and optional. Requested ids
    without observations are returned in the second frame (one column
    ``series_id``) and never raise.
    """
    df = obs
    if series_ids is not None:
        df = df.filter(F.col("series_id").isin(list(series_ids)))
    if start is not None:
        df = df.filter(F.col("obs_date") >= as_date(start))
    if end is not None:
        df = df.filter(F.col("obs_date") <= as_date(end))
    latest = latest_observations(df)
    out = latest.select(F.col("obs_date").alias("date"), nan_to_null("value").alias("value"), "series_id")
    spark = obs.sparkSession
    if series_ids is None:
        skipped = spark.createDataFrame([], "series_id string")
    else:
        requested = spark.createDataFrame([(s,) for s in dict.fromkeys(series_ids)], "series_id string")
        present = obs.select("series_id").distinct()
        skipped = requested.join(present, "series_id", "left_anti")
    return out, skipped


def macro_universe(obs: DataFrame, groups: DataFrame, group_names=None, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Observations of every series listed in the named groups, one copy per group.

    An unknown group name raises ``ValueError``. Listed series without
    observations are returned as skipped ``(group_name, series_id)`` rows.
    """
    members = groups.select("group_name", "series_id").distinct()
    if group_names is not None:
        names = list(dict.fromkeys(group_names))
        known = {r[0] for r in groups.filter(F.col("group_name").isin(names)).select("group_name").distinct().collect()}
        unknown = [g for g in names if g not in known]
        if unknown:
            raise ValueError(f"unknown macro group(s): {unknown}")
        members = members.filter(F.col("group_name").isin(names))
    df = obs.join(members, "series_id", "left_semi")
    if start is not None:
        df = df.filter(F.col("obs_date") >= as_date(start))
    if end is not None:
        df = df.filter(F.col("obs_date") <= as_date(end))
    latest = latest_observations(df)
    out = latest.join(members, "series_id").select(
        "group_name", "series_id", F.col("obs_date").alias("date"), nan_to_null("value").alias("value")
    )
    present = obs.select("series_id").distinct()
    skipped = members.join(present, "series_id", "left_anti").select("group_name", "series_id")
    return out, skipped


# ---------------------------------------------------------------- universes and constituents


def universe_members(members: DataFrame, universe: str) -> DataFrame:
    """Symbols of a named universe, trimmed and upper-cased, each once, as column ``ticker``.

    An unknown universe raises ``ValueError``.
    """
    picked = members.filter(F.col("universe") == universe)
    if picked.isEmpty():
        raise ValueError(f"unknown universe: {universe!r}")
    return picked.select(clean_symbol("symbol").alias("ticker")).distinct()


def equity_universe(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Panel rows whose ticker is a member; members without bars add nothing."""
    return panel.join(members, "ticker", "left_semi")


def dotted_symbols(constituents: DataFrame) -> DataFrame:
    """Constituent symbols containing a dot, with the broker spelling (dot replaced by a space)."""
    dotted = constituents.filter(F.col("symbol").contains(".")).select("symbol").distinct()
    return dotted.select("symbol", F.translate("symbol", ".", " ").alias("broker_symbol"))


def ticker_sectors(constituents: DataFrame) -> DataFrame:
    """ticker (broker spelling) and sector (trimmed, lower case) of the constituents; the alphabetically first of several."""
    listed = constituents.select(
        F.translate(clean_symbol("symbol"), ".", " ").alias("ticker"), F.lower(F.trim("sector")).alias("sector")
    )
    return listed.filter(F.col("sector") != "").groupBy("ticker").agg(F.min("sector").alias("sector"))


def sector_counts(constituents: DataFrame) -> DataFrame:
    """Constituents per exact sector value and the number of such values; NULL sectors are skipped."""
    counts = constituents.filter(F.col("sector").isNotNull()).groupBy("sector").agg(F.count(F.lit(1)).alias("n"))
    n_sectors = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select("sector", "n", n_sectors.alias("n_sectors"))

