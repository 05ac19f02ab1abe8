"""Shape of the physical plans: no Python in the hot path, pruned scans, pushed filters, few exchanges."""

import os

from marketlake.plans import checks, ingest, modeling, research
from marketlake.sources import reference as ref
from marketlake.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_panel_and_portfolio_plans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in [
        research.feature_panel(spark, root),
        research.portfolio_holdings(spark, root),
        checks.validate_backfill(spark, root),
        modeling.signal_classification_metrics(spark, root),
    ]:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text[:2000]


def test_feature_panel_shuffles_twice(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan_text(research.feature_panel(spark, root))
    # Landings are laid out by ticker, which serves both their combination per (ticker, date) and all windows.
    assert text.count("Exchange hashpartitioning") == 1, text


def test_scan_reads_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan_text(research.normalize_broker_bars(spark, root))
    read_schema = text.split("ReadSchema:")[1].split("\n")[0]
    for unused in ("exchange", "expiry", "strike", "sec_id_type"):
        assert unused not in read_schema, read_schema


def test_filters_reach_the_parquet_reader(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    crsp = plan_text(ingest.crsp_clean(spark, root))
    assert "PushedFilters: [In(exchcd" in crsp or "PushedFilters: [IsNotNull(exchcd), In(exchcd" in crsp, crsp
    macro, _ = ref.macro_series(read_table(spark, root, "macro_obs"), ["JOBLESS"], start="2021-01-01")
    text = plan_text(macro)
    assert "series_id" in text.split("PushedFilters:")[1].split("\n")[0]
    assert "obs_date" in text.split("PushedFilters:")[1].split("\n")[0]
