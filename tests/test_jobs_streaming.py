"""Batch jobs, streaming jobs and file round trips."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import cleaning, features, quality
from marketlake.plans import ingest, jobs, research
from marketlake.session import shared_root
from marketlake.sources import broker, buckets, paths, sinks
from marketlake.streaming import daily, landings


def _copy_tables(src: str, dst: str, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def _split_landings(src: str, dst_dir: str, pieces: int) -> list[str]:
    """Cut the landed bars into ``pieces`` files by landing time; returns their paths (not yet placed)."""
    table = pq.read_table(os.path.join(src, "broker_bars.parquet")).sort_by("fetched_at")
    n = table.num_rows
    paths = []
    os.makedirs(dst_dir, exist_ok=True)
    for i in range(pieces):
        part = table.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        p = os.path.join(dst_dir, f"landing-{i:03d}.parquet")
        pq.write_table(part, p)
        paths.append(p)
    return paths


def test_upserts_in_pieces_survive_a_restart(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "tables")
    bars_dir = os.path.join(root, "broker_bars.parquet")
    os.makedirs(bars_dir)
    staged = _split_landings(src, str(tmp_path / "staged"), 4)
    work = str(tmp_path / "work")
    for p in staged[:2]:
        shutil.copy(p, bars_dir)
    landings.run_upserts(spark, root, work, max_files_per_trigger=1, compact_every=3)
    for p in staged[2:]:
        shutil.copy(p, bars_dir)
    table = landings.run_upserts(spark, root, work, max_files_per_trigger=1, compact_every=3)
    assert os.path.isdir(os.path.join(landings.base_folder(table), "v0000000002"))
    assert len([n for n in os.listdir(table) if n.startswith("batch=")]) == 4
    got = landings.as_panel(landings.read_keyed(spark, table))
    want = research.normalize_broker_bars(spark, src)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A trigger with nothing new changes nothing.
    landings.run_upserts(spark, root, work, max_files_per_trigger=1, compact_every=3)
    assert len([n for n in os.listdir(table) if n.startswith("batch=")]) == 4


def test_validation_stream_matches_daily_checks(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    found = daily.daily_validation_stream(spark, src, str(tmp_path / "work"))
    panel = research.normalize_broker_bars(spark, src)
    members = spark.read.parquet(os.path.join(src, "universe_members.parquet")).filter("universe = 'broad'")
    members = members.select(F.upper(F.trim("symbol")).alias("ticker")).distinct()
    rows = panel.join(members, "ticker", "left_semi")
    want = quality.per_day_findings(rows, members)
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    d = rows.agg(F.max("date")).first()[0]
    one_day = quality.validate_daily(rows.filter(F.col("date") == d), members, d)
    tagged = found.filter(F.col("date") == d).drop("date")
    assert tagged.exceptAll(one_day).count() == 0 and one_day.exceptAll(tagged).count() == 0


def test_daily_update_stream_equals_batch(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    root = str(tmp_path / "tables")
    _copy_tables(src, root, ["universe_members"])
    bars_dir = os.path.join(root, "broker_bars.parquet")
    os.makedirs(bars_dir)
    for p in _split_landings(src, str(tmp_path / "staged"), 3):
        shutil.copy(p, bars_dir)
    streamed = daily.daily_update_stream(spark, root, str(tmp_path / "work"), universe="core")
    batch = jobs.daily_update(spark, src, universe="core").output
    assert batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_daily_update_stream_survives_stops_anywhere(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.01")
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _copy_tables(src, root, ["universe_members"])
    bars_dir = os.path.join(root, "broker_bars.parquet")
    os.makedirs(bars_dir)
    staged = _split_landings(src, str(tmp_path / "staged"), 4)
    # Stops within the history, so that later landings also correct days before the mark.
    for arrived in (staged[:2], staged[2:]):
        for p in arrived:
            shutil.copy(p, bars_dir)
        streamed = daily.daily_update_stream(spark, root, work, universe="core")
    batch = jobs.daily_update(spark, src, universe="core").output
    assert batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    published = sorted(os.listdir(os.path.join(work, "production")))
    shutil.copy(staged[3], os.path.join(bars_dir, "repeats.parquet"))
    daily.daily_update_stream(spark, root, work, universe="core")
    assert sorted(os.listdir(os.path.join(work, "production"))) == published


WEEKDAYS = [d for i in range(40) if (d := dt.date(2024, 6, 3) + dt.timedelta(i)).weekday() < 5]


def _land(spark, root, closes, request_id=1):
    """Adds landings of invented instruments: ``closes`` has ticker, day and close."""
    rows = [
        (1, t, "STK", f"{d:%Y%m%d}", float(c), float(c), float(c), float(c), 10.0, request_id, dt.datetime(2024, 7, 30))
        for t, d, c in closes
    ]
    schema = (
        "con_id long, symbol string, sec_type string, bar_date string, open double, high double, low double, "
        "close double, volume double, request_id long, fetched_at timestamp"
    )
    bars = spark.createDataFrame(rows, schema).selectExpr("*", "'USD' as currency", "string(null) as sec_id")
    bars.coalesce(1).write.mode("append").parquet(os.path.join(root, "broker_bars.parquet"))


def _two_instruments(spark, root):
    """Two invented instruments with a bar each weekday; the close of day i is 100 + i and 50."""
    _land(spark, root, [(t, d, c) for i, d in enumerate(WEEKDAYS) for t, c in (("AAA", 100 + i), ("BBB", 50))])
    members = spark.createDataFrame([("core", "AAA"), ("core", "BBB")], "universe string, symbol string")
    members.write.parquet(os.path.join(root, "universe_members.parquet"))


def test_stream_recomputes_only_changed_tickers(spark, tmp_path):
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _two_instruments(spark, root)
    settings = {"universe": "core", "mark": WEEKDAYS[20], "as_of": WEEKDAYS[-1]}

    def run():
        rows = daily.daily_update_stream(spark, root, work, **settings).collect()
        return {(r.ticker, r.date): (r.close, r.ret) for r in rows}

    first = run()
    assert len(first) == 2 * len(WEEKDAYS)
    # A mark in the stored rows shows whether they are computed again.
    production = os.path.join(work, "production")
    (version,) = os.listdir(production)
    stored = jobs.read_set(spark, os.path.join(production, version), jobs.PRODUCTION_COLUMNS)
    jobs.write_set(stored.withColumn("ret", F.lit(9.0)), str(tmp_path / "marked"))
    shutil.rmtree(os.path.join(production, version))
    shutil.copytree(tmp_path / "marked", os.path.join(production, version))
    _land(spark, root, [("AAA", WEEKDAYS[3], 206.0), ("BBB", WEEKDAYS[4], 50.0)], request_id=2)
    second = run()
    assert {k for k, (_, ret) in second.items() if ret == 9.0} == {k for k in first if k[0] == "BBB"}
    assert second["AAA", WEEKDAYS[3]] == (206.0, 206 / 102 - 1)
    assert second["AAA", WEEKDAYS[-1]] == first["AAA", WEEKDAYS[-1]]
    # A bar that lands again unchanged publishes nothing.
    _land(spark, root, [("AAA", WEEKDAYS[3], 206.0)], request_id=3)
    assert run() == second and len(os.listdir(production)) == 2


def test_a_landing_older_than_the_known_one_publishes_nothing(spark, tmp_path):
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _two_instruments(spark, root)
    settings = {"universe": "core", "mark": WEEKDAYS[20], "as_of": WEEKDAYS[-1]}
    first = daily.daily_update_stream(spark, root, work, **settings).collect()
    _land(spark, root, [("AAA", WEEKDAYS[3], 999.0)], request_id=0)
    assert sorted(daily.daily_update_stream(spark, root, work, **settings).collect()) == sorted(first)
    assert len(os.listdir(os.path.join(work, "production"))) == 1


def test_streams_keep_no_second_copy_of_the_bars(spark, tmp_path):
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _two_instruments(spark, root)
    table = landings.run_upserts(spark, root, work)
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))
    plan = landings.read_keyed(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_three_daily_updates_in_one_folder(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    days = WEEKDAYS
    _two_instruments(spark, root)
    mark, *next_days = days[-4:]
    paths, before = [], {}
    for as_of in next_days:
        result = jobs.daily_update(spark, root, "core", mark=mark, as_of=as_of, out_root=out)
        paths.append(result.paths["production"])
        closes = {(r.ticker, r.date): r.close for r in result.output.collect()}
        upto = [d for d in days if d <= as_of]
        assert closes == {(t, d): c for i, d in enumerate(upto) for t, c in (("AAA", 100.0 + i), ("BBB", 50.0))}
        before[paths[-1]] = sorted(os.listdir(paths[-1]))
    assert [os.path.basename(p) for p in paths] == ["v0000000001", "v0000000002", "v0000000003"]
    assert all(sorted(os.listdir(p)) == names for p, names in before.items())
    assert spark.read.parquet(paths[0]).agg(F.max("date")).first()[0] == next_days[0]


def test_universe_and_dates_are_filtered_before_landings_are_combined(spark, data_dir):
    rows, _ = jobs.universe_rows(spark, os.path.join(data_dir, "sf0.001"), "core", "2024-06-28", "2024-07-31")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")
    physical = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(bar_date,2024-06-28)" in physical and "LessThanOrEqual(bar_date,20240731)" in physical


def test_daily_update_does_nothing_when_as_of_is_stored(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    result = jobs.daily_update(spark, src, universe="core", mark="2024-06-28", as_of="2024-06-28")
    assert result.output.count() == 0 and not result.stopped


def test_backfill_stops_on_critical_and_writes_nothing(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "tables")
    _copy_tables(src, root, ["broker_bars"])
    # A universe whose only member never traded: made up for the test.
    spark.createDataFrame([("ghost", "NOSUCH")], "universe string, symbol string").write.parquet(
        os.path.join(root, "universe_members.parquet")
    )
    out = str(tmp_path / "out")
    result = jobs.backfill(spark, root, universe="ghost", out_root=out)
    assert result.stopped and result.output.count() == 0
    assert not os.path.exists(os.path.join(out, "research"))
    assert [(r.check, r.severity) for r in result.findings.collect()] == [("empty", "critical")]


def test_backfill_is_repeatable_and_production_is_two_years(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "out")
    first = jobs.backfill(spark, src, out_root=out)
    rows_first = first.output.collect()
    second = jobs.backfill(spark, src, out_root=out)
    assert sorted(rows_first) == sorted(second.output.collect())
    prod = spark.read.parquet(second.paths["production"])
    assert prod.agg(F.min("date")).first()[0] >= dt.date(2023, 12, 31)
    assert set(second.counts) == {"removed_repeats", "filled_values", "dropped_tickers", "flagged_rows"}


def test_unknown_universe_and_group_raise(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ValueError):
        jobs.universe_rows(spark, src, "no-such-universe")
    with pytest.raises(ValueError):
        ingest.macro_group_ingest(spark, src, group_names=["no-such-group"])


def test_macro_ingest_reports_skipped_and_takes_latest_vintage(spark, data_dir, caplog):
    src = os.path.join(data_dir, "sf0.001")
    out = ingest.macro_ingest(spark, src, series_ids=["JOBLESS", "NOT_A_SERIES"], start="2021-01-01")
    assert "NOT_A_SERIES" in caplog.text
    obs = spark.read.parquet(os.path.join(src, "macro_obs.parquet")).filter("series_id = 'JOBLESS'")
    latest = obs.groupBy("obs_date").agg(F.max_by("value", "fetched_at").alias("v"))
    joined = out.join(latest, out.date == latest.obs_date)
    assert joined.filter(~F.col("value").eqNullSafe(F.col("v"))).count() == 0
    assert out.agg(F.min("date")).first()[0] >= dt.date(2021, 1, 1)


def test_constituents_round_trip(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "cons")
    back = ingest.constituents_export(spark, src, out_path=out)
    original = spark.read.parquet(os.path.join(src, "constituents.parquet")).select("symbol", "company", "sector", "date_added")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert len([n for n in os.listdir(out) if n.endswith(".csv")]) == 1


def test_vendor_ingest_writes_a_dated_raw_set(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "vendor")
    back = ingest.vendor_ingest(spark, src, out_root=out, run_date=dt.date(2026, 1, 5))
    assert os.path.isdir(os.path.join(out, "raw", "vendor_daily_20260105"))
    assert back.filter(F.col("date") >= dt.date(2026, 1, 1)).count() == 0


def test_instrument_ids_ignore_repeats(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    bars = spark.read.parquet(os.path.join(src, "broker_bars.parquet"))
    once = broker.instrument_ids(bars)
    thrice = broker.instrument_ids(bars.unionByName(bars).unionByName(bars))
    assert once.exceptAll(thrice).count() == 0 and thrice.exceptAll(once).count() == 0


def test_security_csv_extracts_round_trip(spark, data_dir, tmp_path):
    from marketlake.sources import reference as ref

    src = os.path.join(data_dir, "sf0.01")
    table = spark.read.parquet(os.path.join(src, "crsp_daily.parquet"))
    paths = []
    for (name,) in table.select("file_name").distinct().collect():
        part = table.filter(F.col("file_name") == name).drop("file_name")
        upper = part.select(*[F.col(c).alias(c if c == "date" else c.upper()) for c in part.columns])
        out = str(tmp_path / name.replace(".csv", ""))
        upper.coalesce(1).write.option("header", True).csv(out)
        paths.append(out)
    stacked = ref.read_security_csv(spark, paths)
    assert stacked.count() == table.count()
    got = ref.crsp_clean(stacked)
    want = ref.crsp_clean(table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_process_prices_reports_its_counts(spark, data_dir, caplog):
    import logging

    caplog.set_level(logging.INFO, logger="marketlake.plans.research")
    src = os.path.join(data_dir, "sf0.001")
    clean = research.process_prices(spark, src)
    assert clean.count() > 0
    assert "removed_repeats" in caplog.text and "flagged_rows" in caplog.text


def test_reading_a_missing_stored_set_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.read_set(spark, str(tmp_path / "nothing-here"))


def test_only_committed_versions_are_read(spark, tmp_path):
    from marketlake.sources import sinks

    base = str(tmp_path / "sets")
    spark.range(3).write.parquet(sinks.version_path(base, 1))
    os.makedirs(sinks.version_path(base, 2))  # a version whose write never finished
    assert sinks.latest_version(spark, base) == sinks.version_path(base, 1)
    spark.range(5).write.parquet(sinks.version_path(base, 3))
    assert sinks.latest_version(spark, base) == sinks.version_path(base, 3)
    assert sinks.latest_version(spark, str(tmp_path / "none")) is None


def exchanges(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]


def test_features_and_updates_of_a_stored_set_leave_it_where_it_is(spark, tmp_path):
    rows = spark.range(3000).selectExpr(
        "concat('T', id % 30) AS ticker",
        "date_add(date'2024-01-01', cast(id div 30 AS int)) AS date",
        "1.0D + id % 7 AS open", "9.0D AS high", "0.5D AS low", "2.0D + id % 5 AS close", "100.0D AS volume",
    )
    path = str(tmp_path / "set")
    buckets.write_buckets(rows.filter("date < '2024-04-01'"), path, 5)
    stored = jobs.read_set(spark, path)
    assert spark.catalog.listTables() == [] and buckets.bucket_count(spark, path) == 5
    assert exchanges(features.feature_panel(cleaning.process_prices(stored))) == []
    new = rows.filter("date >= '2024-04-01'")
    updated = jobs.production_rows(stored, new.repartition(5, "ticker"), "2024-04-09")
    moved = exchanges(updated.repartition(5, "ticker"))
    assert len(moved) == 1 and "REPARTITION_BY_NUM" in moved[0]
    published = jobs.publish_update(stored, new, "2024-04-09", str(tmp_path / "next"), 5)
    plain = jobs.production_rows(spark.read.parquet(path), new, "2024-04-09")
    assert published.count() == plain.count() == 3000
    assert published.exceptAll(plain).isEmpty()
    # Sets without buckets are read and continued too.
    jobs.write_set(stored, str(tmp_path / "plain"))
    continued = jobs.publish_update(jobs.read_set(spark, str(tmp_path / "plain")), new, "2024-04-09", str(tmp_path / "other"))
    assert continued.exceptAll(plain).isEmpty()


def test_jobs_remove_their_copies_and_keep_what_they_publish(spark, data_dir, tmp_path):
    def copies():
        return [paths.list_names(spark, f"{shared_root(spark)}/{name}") for name in ("stitched", "daily_new_rows")]

    before, out = copies(), str(tmp_path / "out")
    result = jobs.daily_update(spark, os.path.join(data_dir, "sf0.01"), universe="core", out_root=out)
    assert copies() == before
    assert result.output.count() > 0 and result.findings.count() >= 0
    assert len(sinks.versions(spark, f"{out}/production")) == 2 and len(sinks.versions(spark, f"{out}/research")) == 1


def test_copies_go_with_the_job_that_made_them(spark):
    def exists(copy):
        return os.path.exists(copy.inputFiles()[0].removeprefix("file://"))

    with pytest.raises(ZeroDivisionError), sinks.temporary_copies(spark):
        outer = sinks.materialize(spark.range(3), "copy")
        with sinks.temporary_copies(spark):
            inner = sinks.materialize(spark.range(3), "copy")
        assert exists(outer) and not exists(inner)
        raise ZeroDivisionError
    assert not exists(outer) and exists(sinks.materialize(spark.range(3), "copy"))


def test_a_set_without_rows_keeps_its_columns(spark, tmp_path):
    none = spark.createDataFrame([], "ticker string, date date, close double")
    assert buckets.write_buckets(none, str(tmp_path / "none"), 3).columns == none.columns
    assert buckets.read_buckets(spark, str(tmp_path / "none")).count() == 0


def test_the_first_landings_are_kept_by_ticker(spark, tmp_path):
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _two_instruments(spark, root)
    bars = landings.as_panel(landings.read_keyed(spark, landings.run_upserts(spark, root, work)))
    assert bars.count() == 2 * len(WEEKDAYS)
    assert exchanges(features.feature_panel(cleaning.process_prices(bars))) == []


def test_universe_rows_are_shuffled_once_for_checks_and_cleaning(spark, data_dir, tmp_path):
    rows, _ = jobs.universe_rows(spark, os.path.join(data_dir, "sf0.001"), "core", "2024-01-02", "2024-12-31", partitions=5)
    moved = exchanges(rows.repartition(5, "ticker"))
    assert len([line for line in moved if "REPARTITION" in line]) == 1
    kept = buckets.write_buckets(rows.select(*jobs.STORED_COLUMNS), str(tmp_path / "rows"), 5)
    assert exchanges(cleaning.process_prices(kept)) == [] and exchanges(quality.duplicate_findings(kept)) == []
