"""Supervised datasets built from the feature panel.

Rows are ordered in time by ``(date, ticker)``. A global row position is
never computed with an unpartitioned window: rows are counted per date (one
small table, bounded by the number of trading days), running offsets are
taken on that table, and each row's position is its date's offset plus its
rank among that date's tickers.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketlake.functions import by_ticker, ratio_minus_one
from marketlake.operators.features import MODEL_FEATURES

DATASET_COLUMNS = ["ticker", "date", *MODEL_FEATURES, "forward_return", "target", "split"]


def forward_target(features: DataFrame, horizon: int = 1, target_type: str = "binary", unknown_as_down: bool = False) -> DataFrame:
    """Add ``forward_return`` (close ``horizon`` rows later of the same ticker / close - 1) and ``target``.

    ``binary`` targets are 1 when the forward return is positive, else 0;
    ``continuous`` targets are the forward return itself. An unknown future
    gives a NULL forward return; ``unknown_as_down=True`` labels those rows 0
    instead of leaving the target NULL.
    """
    if target_type not in ("binary", "continuous"):
        raise ValueError(f"unknown target type: {target_type!r}")
    fwd = ratio_minus_one(F.lead("close", horizon).over(by_ticker()), F.col("close"))
    df = features.withColumn("forward_return", fwd)
    if target_type == "continuous":
        return df.withColumn("target", F.col("forward_return"))
    up = (F.col("forward_return") > 0).cast("int")
    target = F.coalesce(up, F.lit(0)) if unknown_as_down else up
    return df.withColumn("target", target)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    return df.dropna(subset=columns)


def date_offsets(df: DataFrame, time: str = "date") -> DataFrame:
    """Per date: its row count, the number of rows on earlier dates and the total row count.

    The table has one row per trading day, so its running sums run in one
    task whatever the number of instruments.
    """
    counts = df.groupBy(time).agg(F.count(F.lit(1)).alias("n_rows"))
    before = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        time,
        "n_rows",
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("offset"),
        F.sum("n_rows").over(Window.partitionBy()).alias("n_total"),
    )


def with_position(df: DataFrame, key: str = "ticker", time: str = "date") -> DataFrame:
    """Add ``position`` (0-based row number in ``(date, ticker)`` order) and ``n_total``.

    Rows are numbered within their date after one exchange on ``date``; the
    per-date counts come from that same partitioning, and their running
    offsets (one row per trading day, a size fixed by the calendar rather
    than by the number of instruments) are broadcast back.
    """
    within = F.row_number().over(Window.partitionBy(time).orderBy(key)) - 1
    ranked = df.withColumn("_within", within)
    offsets = date_offsets(ranked, time)
    return ranked.join(F.broadcast(offsets.select(time, "offset", "n_total")), time).select(
        *df.columns, (F.col("offset") + F.col("_within")).alias("position"), "n_total"
    )


def with_boundary_position(df: DataFrame, boundaries: list[int], key: str = "ticker", time: str = "date") -> DataFrame:
    """Add ``position`` exact wherever it decides a side of one of ``boundaries``.

    A boundary ``b`` splits positions into ``< b`` and ``>= b``. Dates that no
    boundary cuts through lie wholly on one side of every boundary, so each
    of their rows gets the date's first position; only the few dates a
    boundary cuts through are ordered by ticker. Comparisons of ``position``
    with any boundary therefore equal those of the exact row number, without
    shuffling all rows by date.
    """
    offsets = date_offsets(df, time)
    cut = F.lit(False)
    for b in boundaries:
        cut = cut | ((F.col("offset") < F.lit(b)) & (F.lit(b) < F.col("offset") + F.col("n_rows")))
    tagged = df.join(F.broadcast(offsets.select(time, "offset", "n_rows", cut.alias("_cut"))), time)
    settled = tagged.filter(~F.col("_cut")).withColumn("position", F.col("offset"))
    within = F.row_number().over(Window.partitionBy(time).orderBy(key)) - 1
    ordered = tagged.filter(F.col("_cut")).withColumn("position", F.col("offset") + within)
    return settled.unionByName(ordered).select(*df.columns, "position")


def fold_boundaries(folds: list) -> list[int]:
    """Positions where fold parts start or end, from collected fold rows (a handful of numbers)."""
    out = set()
    for f in folds:
        out |= {int(f["train_lo"]), int(f["test_lo"]), int(f["test_lo"] + f["n_test"])}
    return sorted(out)


def rows_at(df: DataFrame, positions: list[int], key: str = "ticker", time: str = "date") -> dict[int, Row]:
    """``time`` and ``key`` of the rows at some positions of the ``(date, ticker)`` order; none for positions past the end.

    Only the dates that hold these rows are ordered by ticker. With :func:`comes_before`, a few such rows
    cut a stored table into parts that are read from it directly, without storing or shuffling its rows again.
    """
    wanted = F.broadcast(df.sparkSession.createDataFrame([(p,) for p in positions], "position bigint"))
    held = (F.col("offset") <= F.col("position")) & (F.col("position") < F.col("offset") + F.col("n_rows"))
    dates = wanted.join(date_offsets(df, time), held).select(time, "offset", "position")
    within = F.row_number().over(Window.partitionBy("position").orderBy(key)) - 1
    found = df.select(time, key).join(F.broadcast(dates), time).withColumn("_within", within)
    found = found.filter(F.col("offset") + F.col("_within") == F.col("position"))
    return {r["position"]: r for r in found.select("position", time, key).collect()}


def comes_before(df: DataFrame, row: Row | None, key: str = "ticker", time: str = "date") -> Column:
    """Whether a row comes before ``row`` in ``(date, ticker)`` order; all rows do where ``row`` is None."""
    if row is None:
        return F.lit(True)
    edge = [F.lit(row[c]).cast(df.schema[c].dataType).alias(c) for c in (time, key)]
    return F.struct(time, key) < F.struct(*edge)


def split_stored_rows(df: DataFrame, test_size: float = 0.2) -> DataFrame:
    """:func:`time_split` of a stored table with one row per ticker and date, as a plain column of its rows."""
    cut = math.floor(df.count() * (1.0 - test_size))
    train = comes_before(df, rows_at(df, [cut]).get(cut))
    return df.withColumn("split", F.when(train, "train").otherwise("test"))


def split_by_position(df: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Add ``split`` from ``position`` and ``n_total``: the first ``int(n * (1 - test_size))`` rows train."""
    cut = F.floor(F.col("n_total") * F.lit(1.0 - test_size))
    return df.withColumn("split", F.when(F.col("position") < cut, "train").otherwise("test"))


def time_split(df: DataFrame, test_size: float = 0.2, key: str = "ticker", time: str = "date") -> DataFrame:
    """Add ``split``: the first ``int(n * (1 - test_size))`` rows in ``(date, ticker)`` order train.

    Only the one date that straddles the cut needs its rows ordered by
    ticker; every other date is wholly train or wholly test, decided from
    per-date counts (one row per trading day, broadcast). So the rows are
    not shuffled by date at all, and no date is sorted except the cut date.
    """
    offsets = date_offsets(df, time)
    cut = F.floor(F.col("n_total") * F.lit(1.0 - test_size))
    tagged = df.join(F.broadcast(offsets), time)
    whole_train = F.col("offset") + F.col("n_rows") <= cut
    whole_test = F.col("offset") >= cut
    settled = tagged.filter(whole_train | whole_test).withColumn(
        "split", F.when(whole_train, "train").otherwise("test")
    )
    within = F.row_number().over(Window.partitionBy(time).orderBy(key)) - 1
    straddling = tagged.filter(~(whole_train | whole_test)).withColumn(
        "split", F.when(F.col("offset") + within < cut, "train").otherwise("test")
    )
    return settled.unionByName(straddling).select(*df.columns, "split")


def supervised_dataset(
    features: DataFrame,
    horizon: int = 1,
    test_size: float = 0.2,
    feature_names: list[str] = MODEL_FEATURES,
    keep_position: bool = False,
) -> DataFrame:
    """Model table: features, forward return, direction label and a time-ordered split."""
    df = complete_model_rows(features, horizon, feature_names)
    cols = ["ticker", "date", *feature_names, "forward_return", "target", "split"]
    if keep_position:
        return split_by_position(with_position(df), test_size).select(*cols, "position")
    return time_split(df, test_size).select(*cols)


def complete_model_rows(features: DataFrame, horizon: int = 1, feature_names: list[str] = MODEL_FEATURES) -> DataFrame:
    """Rows of the model table before numbering: features, forward return and label, none missing."""
    df = forward_target(features, horizon).select("ticker", "date", *feature_names, "forward_return", "target")
    return complete_rows(df, [*feature_names, "forward_return"])


def fold_table(spark, n, n_splits: int = 5, train_size: float = 0.6, test_size: float = 0.1) -> DataFrame:
    """Walk-forward folds as position ranges for ``n`` rows (a column or a number).

    Fold ``i`` starts at ``int(i * n * (1 - train_size - test_size) / n_splits)``
    in doubles, trains on ``int(n * train_size)`` positions and tests on the
    next ``int(n * test_size)``; folds stop at the first whose test part would
    run past the last row. Columns: ``fold, train_lo, n_train, test_lo, n_test``.
    """
    n = n if isinstance(n, Column) else F.lit(n)
    gap = 1.0 - train_size - test_size
    start = F.floor(F.col("id").cast("double") * n * F.lit(gap) / F.lit(float(n_splits)))
    folds = spark.range(n_splits).select(
        F.col("id").cast("int").alias("fold"),
        start.cast("bigint").alias("train_lo"),
        F.floor(n * F.lit(train_size)).cast("bigint").alias("n_train"),
        F.floor(n * F.lit(test_size)).cast("bigint").alias("n_test"),
        n.cast("bigint").alias("_n"),
    )
    folds = folds.withColumn("test_lo", F.col("train_lo") + F.col("n_train"))
    return folds.filter(F.col("test_lo") + F.col("n_test") - 1 <= F.col("_n") - 1).drop("_n")


def fold_layout(dataset: DataFrame, n_splits: int = 5, train_size: float = 0.6, test_size: float = 0.1) -> DataFrame:
    """Walk-forward folds of ``dataset`` (see :func:`fold_table`)."""
    n = dataset.agg(F.count(F.lit(1))).scalar()
    return fold_table(dataset.sparkSession, n, n_splits, train_size, test_size)


def walk_forward_splits(dataset: DataFrame, n_splits: int = 5, train_size: float = 0.6, test_size: float = 0.1) -> DataFrame:
    """One row per fold with row counts and the first and last date of its train and test parts.

    Only per-date row counts are needed: the fold edges are positions, and a
    position falls on the date whose offset range contains it, so no row of
    the dataset is numbered individually.
    """
    offsets = date_offsets(dataset)
    n = offsets.agg(F.max("n_total")).scalar()
    folds = fold_table(dataset.sparkSession, n, n_splits, train_size, test_size)
    edges = folds.select(
        "fold",
        "n_train",
        "n_test",
        F.col("train_lo").alias("p_train_start"),
        (F.col("train_lo") + F.col("n_train") - 1).alias("p_train_end"),
        F.col("test_lo").alias("p_test_start"),
        (F.col("test_lo") + F.col("n_test") - 1).alias("p_test_end"),
    )
    out = edges.select("fold", "n_train", "n_test")
    for p, name in [
        ("p_train_start", "train_start"),
        ("p_train_end", "train_end"),
        ("p_test_start", "test_start"),
        ("p_test_end", "test_end"),
    ]:
        cond = (F.col(p) >= F.col("offset")) & (F.col(p) < F.col("offset") + F.col("n_rows"))
        looked = F.broadcast(edges.select("fold", p)).join(offsets, cond).select("fold", F.col("date").alias(name))
        out = out.join(looked, "fold", "left")
    return out.select("fold", "n_train", "n_test", "train_start", "train_end", "test_start", "test_end")


def fold_rows(dataset_with_position: DataFrame, folds: DataFrame) -> DataFrame:
    """Rows of every fold tagged ``fold`` and ``part`` ('train' or 'test').

    The fold table has at most ``n_splits`` rows, so it is broadcast; a row
    appears once per fold that uses it.
    """
    f = F.broadcast(folds)
    pos = F.col("position")
    in_train = (pos >= F.col("train_lo")) & (pos < F.col("test_lo"))
    in_test = (pos >= F.col("test_lo")) & (pos < F.col("test_lo") + F.col("n_test"))
    joined = dataset_with_position.join(f, in_train | in_test)
    return joined.withColumn("part", F.when(in_train, "train").otherwise("test")).drop(
        "train_lo", "n_train", "test_lo", "n_test"
    )


def class_balance(dataset: DataFrame) -> DataFrame:
    """Down and up label counts and the up share, overall ('all') and per split."""
    def counts(df: DataFrame, split) -> DataFrame:
        g = df.groupBy(split.alias("split")) if split is not None else df.groupBy(F.lit("all").alias("split"))
        return g.agg(
            F.count_if(F.col("target") == 0).alias("n_down"),
            F.count_if(F.col("target") == 1).alias("n_up"),
        )

    both = counts(dataset, None).unionByName(counts(dataset, F.col("split")))
    return both.select(
        "split", "n_down", "n_up", F.try_divide(F.col("n_up"), F.col("n_down") + F.col("n_up")).alias("up_ratio")
    )


def random_split(dataset: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Random but repeatable train/test membership, ignoring time order.

    Membership hashes ``(seed, ticker, date)`` into [0, 1), so it does not
    depend on row order or partitioning. A random split lets the model see
    the future of its test rows, hence the warning.
    """
    warnings.warn("a random split ignores time order: test rows can precede training rows (look-ahead)", UserWarning, stacklevel=2)
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("ticker"), F.col("date")), F.lit(1 << 53))
    u = h.cast("double") / F.lit(float(1 << 53))
    return dataset.select("ticker", "date", F.when(u < test_size, "test").otherwise("train").alias("split"))
