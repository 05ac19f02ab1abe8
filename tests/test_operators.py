"""Edge cases of the panel operators on small frames built here.

All prices, tickers and dates below are made up for the tests.
"""

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlake.operators import cleaning, cross_section, datasets, features, quality, strategy
from marketlake.sources import broker

PANEL_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume double"
D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def panel(spark, closes, ticker="AAA", volume=100.0):
    rows = [(ticker, day(i), c, c, c, c, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def column(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_gaps_are_filled_forward_and_returns_follow(spark):
    out = cleaning.process_prices(panel(spark, [None, 10.0, None, 12.0]))
    assert column(out, "close") == [None, 10.0, 10.0, 12.0]
    rets = column(out, "ret")
    assert rets[0] is None and rets[1] is None
    assert rets[2] == 0.0 and math.isclose(rets[3], 0.2)


def test_outlier_edge_is_strict(spark):
    out = cleaning.process_prices(panel(spark, [100.0, 150.0, 226.0]))
    assert column(out, "outliers") == [False, False, True]


def test_zero_previous_close_gives_no_return(spark):
    out = cleaning.process_prices(panel(spark, [0.0, 5.0]))
    assert column(out, "ret") == [None, None]
    assert column(out, "outliers") == [False, False]


def test_empty_ticker_is_dropped(spark):
    df = panel(spark, [None, None], "EMPTY").unionByName(panel(spark, [1.0, 2.0], "FULL"))
    out = cleaning.process_prices(df)
    assert {r.ticker for r in out.collect()} == {"FULL"}


def test_flat_bars_repeat_only_without_date(spark):
    df = panel(spark, [5.0, 5.0])
    assert cleaning.drop_repeats(df).count() == 2
    assert cleaning.drop_repeats(df, ignore_date=True).count() == 1


def test_leap_day_retention(spark):
    row = spark.range(1).select(cleaning.retention_cutoff("2024-02-29").alias("c")).first()
    assert row.c == dt.date(2022, 2, 28)


def test_warm_up_of_rolling_features(spark):
    closes = [100.0 + i for i in range(22)]
    out = features.feature_panel(cleaning.process_prices(panel(spark, closes))).orderBy("date").collect()
    ma = [r.ma_21d for r in out]
    vol = [r.vol_21d for r in out]
    assert all(v is None for v in ma[:20]) and ma[20] is not None
    assert all(v is None for v in vol[:21]) and vol[21] is not None


def test_rolling_window_needs_every_input(spark):
    closes = [100.0 + i for i in range(30)]
    df = panel(spark, closes).withColumn("volume", F.when(F.col("date") == day(25), None).otherwise(F.col("volume")))
    out = features.feature_panel(cleaning.process_prices(df)).orderBy("date").collect()
    assert out[25].volume_ma_21d is None and out[29].volume_ma_21d is None
    assert out[24].volume_ma_21d == 100.0


def test_skip_momentum_requires_order():
    with pytest.raises(ValueError):
        features.skip_momentum(21, 21)


def test_average_rank_with_ties(spark):
    rows = [(f"T{i}", D0, s) for i, s in enumerate([1.0, 2.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "ticker string, date date, mom_21_252 double")
    out = cross_section.portfolio_holdings(df)
    assert sorted(r["rank"] for r in out.collect()) == [1.0, 2.5, 2.5, 4.0]


def test_quintiles_of_seven(spark):
    rows = [(f"T{i}", D0, float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "ticker string, date date, mom_21_252 double")
    out = cross_section.portfolio_holdings(df).orderBy("signal_value").collect()
    assert [r.quintile for r in out] == [1, 1, 2, 3, 4, 5, 5]
    assert math.isclose(sum(r.w_eq for r in out if r.position == 1), 0.5)
    assert math.isclose(sum(r.w_eq for r in out if r.position == -1), -0.5)
    assert math.isclose(sum(r.w_stdz for r in out if r.position == 1), 0.5)
    assert math.isclose(sum(r.w_stdz for r in out if r.position == -1), -0.5)


def test_single_row_date_has_no_bucket(spark):
    df = spark.createDataFrame([("T0", D0, 1.0)], "ticker string, date date, mom_21_252 double")
    out = cross_section.portfolio_holdings(df).first()
    assert out.quintile is None and out.position == 0 and out.w_eq == 0.0


def test_total_loss_period(spark):
    tue = dt.date(2024, 1, 2)
    rows = [("AAA", tue, 0.1, 1.0), ("AAA", tue + dt.timedelta(days=1), -1.0, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, ret double, mom_21_252 double")
    out = strategy.weekly_ticker_returns(df).first()
    assert out.period_ret == -1.0 and out.n_days == 2


def test_missing_tuesday_lengthens_period(spark):
    tue = dt.date(2024, 1, 2)
    dates = [tue, tue + dt.timedelta(days=3), tue + dt.timedelta(days=8), tue + dt.timedelta(days=14)]
    rows = [("AAA", d, 0.01, 1.0) for d in dates]
    df = spark.createDataFrame(rows, "ticker string, date date, ret double, mom_21_252 double")
    out = strategy.weekly_ticker_returns(df).orderBy("period_start").collect()
    assert [(r.period_start, r.n_days) for r in out] == [(tue, 3), (tue + dt.timedelta(days=14), 1)]


def test_last_label_is_unknown(spark):
    df = panel(spark, [1.0, 2.0, 1.0])
    out = datasets.forward_target(df).orderBy("date").collect()
    assert [r.target for r in out] == [1, 0, None]
    legacy = datasets.forward_target(df, unknown_as_down=True).orderBy("date").collect()
    assert [r.target for r in legacy] == [1, 0, 0]


def test_fold_layout_defaults(spark):
    rows = [(f"T{i % 10}", day(i // 10), i) for i in range(1000)]
    df = spark.createDataFrame(rows, "ticker string, date date, position long")
    folds = datasets.fold_layout(df).orderBy("fold").collect()
    assert [f.train_lo for f in folds] == [0, 60, 120, 180, 240]
    assert {f.n_train for f in folds} == {600} and {f.n_test for f in folds} == {100}


def test_position_follows_date_then_ticker(spark):
    rows = [("B", day(0)), ("A", day(1)), ("A", day(0)), ("C", day(1))]
    df = spark.createDataFrame(rows, "ticker string, date date")
    out = datasets.with_position(df).orderBy("position").collect()
    assert [(r.ticker, r.date) for r in out] == [("A", day(0)), ("B", day(0)), ("A", day(1)), ("C", day(1))]


def test_coverage_severity_boundaries(spark):
    df = spark.createDataFrame([(96,), (95,), (81,), (80,)], "n long")
    sev = df.select(quality.coverage_severity(F.col("n"), F.lit(100)).alias("s")).collect()
    assert [r.s for r in sev] == ["ok", "warning", "warning", "critical"]
    legacy = df.select(quality.coverage_severity(F.col("n"), F.lit(100), legacy_boundary=True).alias("s")).collect()
    assert [r.s for r in legacy] == ["ok", "critical", "warning", "critical"]


def test_zero_price_passes_negative_check_but_fails_strict(spark):
    df = panel(spark, [1.0, 0.0, 2.0])
    members = spark.createDataFrame([("AAA",)], "ticker string")
    found = quality.validate_backfill(df, members).collect()
    assert not [f for f in found if f.check == "negative_price"]
    verdict = quality.validate_strict(df).first()
    assert verdict.passed is False and verdict.failure == "non_positive_open"


def test_empty_input_is_critical(spark):
    df = panel(spark, [1.0]).limit(0)
    members = spark.createDataFrame([("AAA",)], "ticker string")
    found = quality.validate_backfill(df, members).collect()
    assert [(f.check, f.severity) for f in found] == [("empty", "critical")]
    assert quality.has_critical(quality.validate_daily(df, members, "2024-01-01"))


def test_unreadable_bar_dates_are_reported_and_stay_out_of_the_panel(spark):
    # Damaged dates, made up for this test.
    dates = ["20240102", "2024-01-03", None, "", "soon", "2024", "2024010", "20240230", "202401023"]
    rows = [(i, "AAA", d) for i, d in enumerate(dates)]
    bars = spark.createDataFrame(rows, "request_id long, symbol string, bar_date string").selectExpr(
        "1L as con_id", "symbol", "'STK' as sec_type", "'USD' as currency", "null as sec_id", "bar_date",
        *[f"1.5D as {c}" for c in ("open", "high", "low", "close", "volume")], "request_id", "timestamp'2024-01-09' as fetched_at",
    )
    panel = broker.normalize_broker_bars(bars)
    assert sorted(r["date"] for r in panel.collect()) == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    found = quality.unreadable_date_findings(broker.landings(bars)).collect()
    assert [tuple(r) for r in found] == [("unreadable_date", "warning", "AAA", "bar_date", 7)]


def test_landing_parsing_and_latest_wins(spark):
    schema = (
        "con_id long, symbol string, sec_type string, exchange string, currency string, expiry string, "
        "right string, strike double, sec_id_type string, sec_id string, bar_date string, open double, "
        "high double, low double, close double, volume double, request_id long, fetched_at timestamp"
    )
    t1 = dt.datetime(2024, 1, 3, 6)
    t2 = dt.datetime(2024, 1, 9, 6)
    rows = [
        (1, "AAA", "STK", None, None, None, None, None, None, None, "20240102", 1.0, 1.0, 1.0, 1.0, 5.0, 10, t1),
        (1, "AAA", "STK", None, None, None, None, None, None, None, "2024-01-02", 1.0, 1.0, 1.0, 2.0, 5.0, 11, t2),
        (1, "AAA", "STK", None, None, None, None, None, None, None, "20240103", 1.0, 1.0, 1.0, float("nan"), 5.0, 12, t1),
        (2, "EUR", "CASH", None, None, None, None, None, None, None, "20240102", 1.0, 1.0, 1.0, 1.1, -1.0, 13, t1),
        (3, None, "BOND", None, None, None, None, None, "ISIN", "XS1", "20240102", 99.0, 99.0, 99.0, 99.0, 1.0, 14, t1),
        (4, "ZZZ", "OPT", None, None, "20240119", "C", 10.0, None, None, "20240102", 0.5, 0.5, 0.5, 0.5, 1.0, 15, t1),
    ]
    bars = spark.createDataFrame(rows, schema)
    out = {(r.ticker, r.date): r for r in broker.normalize_broker_bars(bars).collect()}
    assert out[("AAA", dt.date(2024, 1, 2))].close == 2.0
    assert out[("AAA", dt.date(2024, 1, 3))].close is None
    assert out[("EURUSD", dt.date(2024, 1, 2))].volume == -1.0
    assert ("BOND_XS1", dt.date(2024, 1, 2)) in out
    assert ("4", dt.date(2024, 1, 2)) in out
    reversed_rows = spark.createDataFrame(list(reversed(rows)) * 3, schema)
    again = broker.normalize_broker_bars(reversed_rows)
    assert again.exceptAll(broker.normalize_broker_bars(bars)).count() == 0


def test_holdings_with_ties_and_one_dominant_date(spark):
    rows = [(f"T{i}", dt.date(2024, 1, 2), float(i * 7 % 400)) for i in range(3000)]
    rows += [(f"T{i}", dt.date(2024, 1, 2 + d), float(i % 3)) for d in (1, 2) for i in range(7)]
    feats = spark.createDataFrame(rows, "ticker string, date date, mom_21_252 double")
    for long_leg in (5, 1):
        found = cross_section.portfolio_holdings(feats, long_leg=long_leg).collect()
        assert len(found) == len(rows)
        for date in {r[1] for r in rows}:
            values = sorted(r[2] for r in rows if r[1] == date)
            for r in (r for r in found if r.date == date):
                below, ties = bisect.bisect_left(values, r.signal_value), values.count(r.signal_value)
                quintile = max(1, math.ceil(5 * below / (len(values) - 1)))
                side = {long_leg: 1, 6 - long_leg: -1}.get(quintile, 0)
                assert (r["rank"], r.quintile, r.position) == (below + (ties + 1) / 2, quintile, side)


def test_approximate_profiles_stay_within_their_bounds(spark, data_dir):
    import os

    from marketlake.plans import checks, research

    root = os.path.join(data_dir, "sf0.01")
    est = checks.approx_daily_breadth(spark, root)
    exact = research.normalize_broker_bars(spark, root).groupBy("date").agg(F.count_distinct("ticker").alias("n"))
    rows = est.join(exact, "date", "full").collect()
    assert all(r.n_tickers_est is not None and r.n is not None for r in rows)
    small = [abs(r.n_tickers_est - r.n) <= 2 for r in rows if r.n < 100]
    large = [abs(r.n_tickers_est - r.n) <= 0.05 * r.n for r in rows if r.n >= 100]
    assert all(small) and (not large or sum(large) >= 0.95 * len(large))
    approx = {r.measure: r for r in checks.approx_observation_stats(spark, root).collect()}
    exact_stats = {r.measure: r for r in checks.observation_stats(spark, root).collect()}
    for m in ("present", "missing"):
        for c in ("count", "mean", "std", "min", "max", "n_all_missing"):
            assert approx[m][c] == exact_stats[m][c]


@pytest.mark.parametrize("test_size", [0.2, 0.5, 0.25])
def test_time_split_matches_numbered_split(spark, test_size):
    # Two tickers a day for four days: a test size of 0.5 or 0.25 cuts exactly between dates.
    rows = [(t, day(d)) for d in range(4) for t in ("A", "B")] + [("C", day(1))]
    df = spark.createDataFrame(rows, "ticker string, date date")
    fast = datasets.time_split(df, test_size)
    numbered = datasets.split_by_position(datasets.with_position(df), test_size).select("ticker", "date", "split")
    assert fast.exceptAll(numbered).count() == 0 and numbered.exceptAll(fast).count() == 0
    n_train = fast.filter("split = 'train'").count()
    assert n_train == int(len(rows) * (1 - test_size))


def test_boundary_positions_decide_like_exact_positions(spark):
    rows = [(t, day(d)) for d in range(6) for t in ("A", "B", "C")][:-1]
    df = spark.createDataFrame(rows, "ticker string, date date")
    exact = {(r.ticker, r.date): r.position for r in datasets.with_position(df).collect()}
    bounds = [0, 4, 9, 13, 17]
    got = {(r.ticker, r.date): r.position for r in datasets.with_boundary_position(df, bounds).collect()}
    assert got.keys() == exact.keys()
    for k, p in exact.items():
        assert all((p < b) == (got[k] < b) for b in bounds)


@pytest.mark.parametrize("test_size", [0.2, 0.5, 0.25, 0.0])
def test_stored_rows_are_split_without_moving_them(spark, test_size):
    rows = [(t, day(d)) for d in range(4) for t in ("A", "B", None)] + [("C", day(1))]
    df = spark.createDataFrame(rows, "ticker string, date date")
    split, plain = datasets.split_stored_rows(df, test_size), datasets.time_split(df, test_size)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    exact = {r.position: (r.date, r.ticker) for r in datasets.with_position(df).collect()}
    found = datasets.rows_at(df, [0, 4, 5, 12, 13])
    assert {p: (r.date, r.ticker) for p, r in found.items()} == {p: exact[p] for p in (0, 4, 5, 12)}


def test_every_backfill_check_fires_on_a_faulty_panel(spark):
    # Made-up faulty panel: a tripled close, a short history, a negative price, an all-null ticker and a repeat.
    good = [("GOOD", day(i), 10.0, 10.0, 10.0, 10.0, 1.0) for i in range(10)]
    jump = [("JUMP", day(i), 10.0, 10.0, 10.0, 30.0 if i == 5 else 10.0, 1.0) for i in range(10)]
    short = [("SHORT", day(i), 10.0, 10.0, 10.0, 10.0, 1.0) for i in range(2)]
    neg = [("NEG", day(i), 10.0, 10.0, -1.0 if i == 3 else 10.0, 10.0, 1.0) for i in range(10)]
    empty = [("EMPTY", day(i), None, None, None, None, 1.0) for i in range(10)]
    repeat = [("GOOD", day(0), 10.0, 10.0, 10.0, 10.0, 1.0)]
    df = spark.createDataFrame(good + jump + short + neg + empty + repeat, PANEL_SCHEMA)
    members = spark.createDataFrame([(t,) for t in ["GOOD", "JUMP", "SHORT", "NEG", "EMPTY", "GONE"]], "ticker string")
    found = {(f.check, f.ticker, f.column_name): f.n for f in quality.validate_backfill(df, members).collect()}
    assert ("missing_ticker", "GONE", None) in found
    assert found[("negative_price", None, "low")] == 1
    assert ("all_null_ticker", "EMPTY", None) in found
    assert found[("low_coverage", "SHORT", None)] == 2
    assert found[("duplicate", "GOOD", None)] == 1
    assert found[("outlier", "JUMP", None)] == 2
    quiet = quality.validate_backfill(spark.createDataFrame(good, PANEL_SCHEMA), members.filter("ticker = 'GOOD'"))
    assert quiet.count() == 0


def test_daily_checks_fire_and_stay_quiet(spark):
    members = spark.createDataFrame([(t,) for t in ["A", "B"]], "ticker string")
    rows = [("A", day(1), 1.0, 1.0, 1.0, 1.0, 1.0), ("B", day(1), None, None, None, None, 1.0)]
    found = {(f.check, f.severity): f.n for f in quality.validate_daily(spark.createDataFrame(rows, PANEL_SCHEMA), members, day(1)).collect()}
    assert found == {("ticker_coverage", "ok"): 2, ("all_null_rows", "warning"): 1}
    late = quality.validate_daily(spark.createDataFrame(rows[:1], PANEL_SCHEMA), members, day(2)).collect()
    assert {(f.check, f.severity) for f in late} == {("ticker_coverage", "critical"), ("expected_date", "critical")}


def test_intraday_bars_use_the_same_operators(spark):
    # Made-up five-minute bars: the time column holds timestamps instead of days.
    start = dt.datetime(2024, 1, 2, 9, 30)
    rows = [("AAA", start + dt.timedelta(minutes=5 * i), 10.0 + i, 10.5 + i, 9.5 + i, 10.0 + i, 100.0) for i in range(30)]
    bars = spark.createDataFrame(rows, "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume double")
    out = features.feature_panel(cleaning.process_prices(bars)).orderBy("date").collect()
    assert len(out) == 30
    assert out[21].ma_21d == sum(10.0 + i for i in range(1, 22)) / 21
    assert math.isclose(out[5].mom_5d, (15.0 / 10.0) - 1)


def test_dotted_symbols_and_sector_counts(spark):
    from marketlake.sources import reference as ref

    # Made-up constituent rows: dotted class shares, a repeated symbol, a null sector and sector spelling variants.
    rows = [
        ("ABCD.B", "Abcd Corp", "Energy", None),
        ("ABCD.B", "ABCD CORP", "Energy ", None),
        ("XY.Z.W", "Xyz Inc", None, None),
        ("PLAIN", "Plain Co", "energy", None),
    ]
    cons = spark.createDataFrame(rows, "symbol string, company string, sector string, date_added date")
    dotted = {(r.symbol, r.broker_symbol) for r in ref.dotted_symbols(cons).collect()}
    assert dotted == {("ABCD.B", "ABCD B"), ("XY.Z.W", "XY Z W")}
    sectors = {(r.sector, r.n, r.n_sectors) for r in ref.sector_counts(cons).collect()}
    assert sectors == {("Energy", 1, 3), ("Energy ", 1, 3), ("energy", 1, 3)}


def test_new_rows_use_one_mark_for_all_tickers(spark):
    stored = panel(spark, [1.0, 2.0, 3.0], "AAA").unionByName(panel(spark, [1.0], "BBB"))
    landed = panel(spark, [1.0, 2.0, 3.0, 4.0, 5.0], "BBB")
    out = cleaning.new_rows(stored, landed, as_of=day(3))
    assert sorted(r.date for r in out.collect()) == [day(3)]


def test_approximate_quartiles_are_close_in_rank(spark, data_dir):
    import os

    from marketlake.operators import profiling
    from marketlake.plans import research

    root = os.path.join(data_dir, "sf0.01")
    panel_rows = research.normalize_broker_bars(spark, root)
    values = sorted(r.present for r in profiling.close_counts(panel_rows).collect())
    n = len(values)
    approx = {r.measure: r for r in profiling.observation_stats(panel_rows, approx=True).collect()}["present"]
    for q, got in [(0.25, approx.p25), (0.5, approx.p50), (0.75, approx.p75)]:
        target = q * (n - 1)
        ranks = [i for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 0.5
