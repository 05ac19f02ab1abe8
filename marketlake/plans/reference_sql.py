"""Reference SQL for the named queries, written for DuckDB over the landed tables.

Each constant states, in plain SQL over views named like the tables, what one
query returns; tests run it and compare with the Spark result. Divisions go
through ``nullif`` because DuckDB returns infinity on a zero divisor, and
literals are cast to DOUBLE because DuckDB reads ``0.5`` as a DECIMAL.
"""

from __future__ import annotations

# Latest landing first: stamp, then values (present before missing, larger first).
LANDING_ORDER = (
    "fetched_at DESC, request_id DESC, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END DESC NULLS LAST" for c in ["open", "high", "low", "close", "volume"])
)

# The daily panel: latest landing per instrument ticker and trading day.
PANEL_CTES = """
landed AS (
  SELECT
    CASE WHEN sec_type = 'BOND' THEN 'BOND_' || sec_id
         WHEN sec_type = 'CASH' THEN symbol || coalesce(currency, 'USD')
         WHEN sec_type = 'OPT' THEN CAST(con_id AS VARCHAR)
         ELSE symbol END AS ticker,
    CAST(strptime(replace(bar_date, '-', ''), '%Y%m%d') AS DATE) AS date,
    con_id, sec_type, open, high, low, close, volume, request_id, fetched_at
  FROM broker_bars
),
ranked_landings AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {LANDING_ORDER}) AS rn
  FROM landed
),
panel AS (
  SELECT ticker, date, sec_type,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM ranked_landings WHERE rn = 1
)""".replace("{LANDING_ORDER}", LANDING_ORDER + ", sec_type DESC NULLS LAST")

# The cleaned panel: repeats dropped, prices forward-filled, empty tickers dropped, returns and flags.
CLEAN_CTES = PANEL_CTES + """,
dedup AS (SELECT DISTINCT ticker, date, open, high, low, close, volume FROM panel),
filled AS (
  SELECT ticker, date,
    last_value(open IGNORE NULLS) OVER run AS open,
    last_value(high IGNORE NULLS) OVER run AS high,
    last_value(low IGNORE NULLS) OVER run AS low,
    last_value(close IGNORE NULLS) OVER run AS close,
    volume
  FROM dedup
  WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
kept AS (
  SELECT * FROM (
    SELECT *, bool_or(coalesce(open, high, low, close) IS NOT NULL) OVER (PARTITION BY ticker) AS has_price FROM filled
  ) WHERE has_price
),
with_ret AS (
  SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM kept
),
clean AS (
  SELECT ticker, date, open, high, low, close, volume, ret, coalesce(abs(ret) > 0.5, false) AS outliers FROM with_ret
)"""

# The fifteen rolling features on the cleaned panel.
FEATURE_CTES = CLEAN_CTES + """,
lagged AS (
  SELECT *,
    lag(close, 1) OVER w AS c1, lag(close, 5) OVER w AS c5, lag(close, 21) OVER w AS c21,
    lag(close, 63) OVER w AS c63, lag(close, 252) OVER w AS c252,
    CASE WHEN count(volume) OVER r21 = 21 THEN avg(volume) OVER r21 END AS volume_ma_21d,
    CASE WHEN count(ret) OVER r21 = 21 THEN stddev_samp(ret) OVER r21 * sqrt(252.0::DOUBLE) END AS vol_21d,
    CASE WHEN count(ret) OVER r63 = 63 THEN stddev_samp(ret) OVER r63 * sqrt(252.0::DOUBLE) END AS vol_63d,
    CASE WHEN count(close) OVER r21 = 21 THEN avg(close) OVER r21 END AS ma_21d,
    CASE WHEN count(close) OVER r50 = 50 THEN avg(close) OVER r50 END AS ma_50d
  FROM clean
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
    r21 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
    r50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
    r63 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
),
feat AS (
  SELECT ticker, date, open, high, low, close, volume, ret, outliers,
    close / nullif(c5, 0) - 1 AS mom_5d,
    close / nullif(c21, 0) - 1 AS mom_21d,
    close / nullif(c63, 0) - 1 AS mom_63d,
    close / nullif(c252, 0) - 1 AS mom_252d,
    (c21 - c252) / nullif(c252, 0) AS mom_21_252,
    (c1 - c21) / nullif(c21, 0) AS mom_1_21,
    volume_ma_21d,
    volume / nullif(volume_ma_21d, 0) AS volume_ratio,
    vol_21d, vol_63d,
    (high - low) / nullif(close, 0) AS range_hl,
    ma_21d, ma_50d,
    (close - ma_21d) / nullif(ma_21d, 0) AS dist_from_ma_21d,
    (close - ma_50d) / nullif(ma_50d, 0) AS dist_from_ma_50d
  FROM lagged
)"""

# Daily quintile book on mom_21_252.
HOLDINGS_CTES = FEATURE_CTES + """,
sig AS (SELECT ticker, date, mom_21_252 AS signal_value FROM feat WHERE mom_21_252 IS NOT NULL),
ranked AS (
  SELECT *,
    (rank() OVER o + count(*) OVER o) / 2.0::DOUBLE AS rank,
    rank() OVER o AS m,
    count(*) OVER p AS n
  FROM sig
  WINDOW o AS (PARTITION BY date ORDER BY signal_value), p AS (PARTITION BY date)
),
quint AS (
  SELECT *, CASE WHEN n > 1 THEN CAST(greatest(1, ceil(5.0::DOUBLE * (m - 1) / (n - 1))) AS INTEGER) END AS quintile
  FROM ranked
),
posd AS (
  SELECT *,
    CASE WHEN quintile = 5 THEN 1 WHEN quintile = 1 THEN -1 ELSE 0 END AS position,
    (rank - avg(rank) OVER p) / nullif(stddev_samp(rank) OVER p, 0) AS z
  FROM quint WINDOW p AS (PARTITION BY date)
),
holdings AS (
  SELECT ticker, date, signal_value, rank, quintile, position,
    CASE WHEN position = 1 THEN 0.5::DOUBLE / sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) OVER p
         WHEN position = -1 THEN -0.5::DOUBLE / sum(CASE WHEN position = -1 THEN 1 ELSE 0 END) OVER p
         ELSE 0.0::DOUBLE END AS w_eq,
    z,
    CASE WHEN position = 1 THEN 0.5::DOUBLE * z / nullif(sum(CASE WHEN position = 1 THEN z END) OVER p, 0)
         WHEN position = -1 THEN -0.5::DOUBLE * z / nullif(sum(CASE WHEN position = -1 THEN z END) OVER p, 0)
         ELSE 0.0::DOUBLE END AS w_stdz
  FROM posd WINDOW p AS (PARTITION BY date)
)"""

# Tuesday-started holding periods of each ticker.
WEEKLY_CTES = HOLDINGS_CTES + """,
sig_rows AS (SELECT ticker, date, ret FROM feat WHERE mom_21_252 IS NOT NULL),
tagged AS (
  SELECT ticker, ret,
    last_value(CASE WHEN isodow(date) = 2 THEN date END IGNORE NULLS)
      OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_start
  FROM sig_rows
),
weekly AS (
  SELECT ticker, period_start, CAST(count(*) AS BIGINT) AS n_days, product(1 + coalesce(ret, 0)) - 1 AS period_ret
  FROM tagged WHERE period_start IS NOT NULL GROUP BY ticker, period_start
),
book AS (
  SELECT h.*, w.period_ret FROM holdings h
  LEFT JOIN weekly w ON h.ticker = w.ticker AND h.date = w.period_start
  WHERE isodow(h.date) = 2
),
pos AS (
  SELECT 'equal' AS scheme, ticker, date, w_eq AS w, period_ret,
    abs(w_eq - lag(w_eq, 1, 0.0::DOUBLE) OVER (PARTITION BY ticker ORDER BY date)) AS turnover
  FROM book
  UNION ALL
  SELECT 'zscore' AS scheme, ticker, date, w_stdz AS w, period_ret,
    abs(w_stdz - lag(w_stdz, 1, 0.0::DOUBLE) OVER (PARTITION BY ticker ORDER BY date)) AS turnover
  FROM book
),
weekly_net AS (
  SELECT scheme, date,
    sum(w * period_ret - 0.001::DOUBLE * turnover) AS net_ret,
    sum(turnover) AS turnover,
    CAST(count(CASE WHEN w IS NOT NULL AND w <> 0 THEN 1 END) AS BIGINT) AS n_positions
  FROM pos GROUP BY scheme, date
)"""

NORMALIZE_BROKER_BARS = f"""WITH {PANEL_CTES}
SELECT ticker, date, sec_type, open, high, low, close, volume FROM panel"""

INSTRUMENT_IDS = f"""WITH {PANEL_CTES},
latest AS (
  SELECT con_id, sec_type, ticker,
    row_number() OVER (PARTITION BY con_id ORDER BY {LANDING_ORDER}, sec_type DESC NULLS LAST, ticker DESC NULLS LAST) AS rk
  FROM landed
),
spans AS (
  SELECT con_id, CAST(count(DISTINCT date) AS BIGINT) AS n_bars, min(date) AS first_date, max(date) AS last_date
  FROM landed GROUP BY con_id
)
SELECT l.con_id, l.sec_type, l.ticker, s.n_bars, s.first_date, s.last_date
FROM latest l JOIN spans s ON l.con_id = s.con_id WHERE l.rk = 1"""

CONFLICTING_BARS = f"""WITH {PANEL_CTES},
versions AS (
  SELECT ticker, date, count(*) AS c, max(fetched_at) AS last_fetched_at
  FROM landed GROUP BY ticker, date, open, high, low, close, volume
)
SELECT ticker, date, CAST(sum(c) AS BIGINT) AS n_landings, CAST(count(*) AS BIGINT) AS n_versions,
  max(last_fetched_at) AS last_fetched_at
FROM versions GROUP BY ticker, date HAVING count(*) > 1"""

PROCESS_PRICES = f"""WITH {CLEAN_CTES}
SELECT ticker, date, open, high, low, close, volume, ret, outliers FROM clean"""

FEATURE_PANEL = f"""WITH {FEATURE_CTES}
SELECT * FROM feat"""

PORTFOLIO_HOLDINGS = f"""WITH {HOLDINGS_CTES}
SELECT * FROM holdings"""

RANK_WEIGHT_PORTFOLIO = f"""WITH {FEATURE_CTES},
tue AS (SELECT ticker, date, mom_21_252 AS signal_value FROM feat WHERE isodow(date) = 2 AND mom_21_252 IS NOT NULL),
pr AS (
  SELECT *, ((rank() OVER o + count(*) OVER o) / 2.0::DOUBLE) / count(*) OVER p AS pct_rank
  FROM tue WINDOW o AS (PARTITION BY date ORDER BY signal_value), p AS (PARTITION BY date)
),
edges AS (SELECT min(pct_rank) AS lo, max(pct_rank) AS hi FROM pr),
bucketed AS (
  SELECT pr.*, CASE WHEN hi > lo
    THEN CAST(least(4, greatest(0, ceil(5.0::DOUBLE * (pct_rank - lo) / (hi - lo)) - 1)) AS INTEGER) END AS bucket
  FROM pr, edges
)
SELECT ticker, date, signal_value, pct_rank, bucket,
  CASE WHEN bucket = 4 THEN 0.5::DOUBLE / sum(CASE WHEN bucket = 4 THEN 1 ELSE 0 END) OVER p
       WHEN bucket = 0 THEN -0.5::DOUBLE / sum(CASE WHEN bucket = 0 THEN 1 ELSE 0 END) OVER p
       ELSE 0.0::DOUBLE END AS w_eq,
  CASE WHEN bucket = 4 THEN 0.5::DOUBLE * pct_rank / nullif(sum(CASE WHEN bucket = 4 THEN pct_rank END) OVER p, 0)
       WHEN bucket = 0 THEN -0.5::DOUBLE * pct_rank / nullif(sum(CASE WHEN bucket = 0 THEN pct_rank END) OVER p, 0)
       ELSE 0.0::DOUBLE END AS w_rank
FROM bucketed WINDOW p AS (PARTITION BY date)"""

WEEKLY_TICKER_RETURNS = f"""WITH {WEEKLY_CTES}
SELECT ticker, period_start, n_days, period_ret FROM weekly"""

LONG_SHORT_BACKTEST = f"""WITH {WEEKLY_CTES}
SELECT scheme, CAST(count(*) AS BIGINT) AS n_periods,
  product(1 + net_ret) - 1 AS total_return,
  pow(product(1 + net_ret), 52.0::DOUBLE / count(*)) - 1 AS ann_return,
  stddev_samp(net_ret) * sqrt(52.0::DOUBLE) AS ann_vol,
  (pow(product(1 + net_ret), 52.0::DOUBLE / count(*)) - 1) / nullif(stddev_samp(net_ret) * sqrt(52.0::DOUBLE), 0) AS sharpe
FROM weekly_net GROUP BY scheme"""

EQUITY_CURVE = f"""WITH {WEEKLY_CTES}
SELECT scheme, date, net_ret,
  product(1 + net_ret) OVER (PARTITION BY scheme ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM weekly_net"""

PORTFOLIO_TURNOVER = f"""WITH {WEEKLY_CTES}
SELECT scheme, date, turnover, 0.001::DOUBLE * turnover AS cost, n_positions FROM weekly_net"""

EXPOSURE_CHECK = f"""WITH {HOLDINGS_CTES}
SELECT 'equal' AS scheme, date, coalesce(sum(w_eq), 0.0) AS net,
  coalesce(sum(CASE WHEN position = 1 THEN w_eq END), 0.0) AS "long",
  coalesce(sum(CASE WHEN position = -1 THEN w_eq END), 0.0) AS "short"
FROM holdings GROUP BY date
UNION ALL
SELECT 'zscore' AS scheme, date, coalesce(sum(w_stdz), 0.0) AS net,
  coalesce(sum(CASE WHEN position = 1 THEN w_stdz END), 0.0) AS "long",
  coalesce(sum(CASE WHEN position = -1 THEN w_stdz END), 0.0) AS "short"
FROM holdings GROUP BY date"""

# Members of a named universe, as the jobs spell them.
MEMBERS_CTE = """members AS (SELECT DISTINCT upper(trim(symbol)) AS ticker FROM universe_members WHERE universe = '{universe}')"""

EQUITY_UNIVERSE = f"""WITH {PANEL_CTES}, {MEMBERS_CTE.format(universe='core')}
SELECT ticker, date, sec_type, open, high, low, close, volume FROM panel WHERE ticker IN (SELECT ticker FROM members)"""

VALIDATE_BACKFILL = f"""WITH {PANEL_CTES}, {MEMBERS_CTE.format(universe='broad')},
rows_in AS (
  SELECT * FROM panel
  WHERE ticker IN (SELECT ticker FROM members) AND date BETWEEN DATE '2020-01-02' AND DATE '2025-12-31'
),
filled_close AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
  FROM rows_in
),
moves AS (SELECT *, lag(fclose) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM filled_close),
stats AS (
  SELECT ticker, count(close) AS n_close, count(coalesce(open, high, low, close)) AS n_priced,
    sum(CASE WHEN abs(fclose / nullif(prev, 0) - 1) > 0.5 THEN 1 ELSE 0 END) AS n_outlier
  FROM moves GROUP BY ticker
),
copies AS (SELECT ticker, count(*) AS c FROM rows_in GROUP BY ticker, date, open, high, low, close, volume),
found AS (
  SELECT 'missing_ticker' AS "check", 'warning' AS severity, ticker, CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS n
  FROM members WHERE ticker NOT IN (SELECT DISTINCT ticker FROM rows_in)
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'open', count(*) FROM rows_in WHERE open < 0 HAVING count(*) > 0
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'high', count(*) FROM rows_in WHERE high < 0 HAVING count(*) > 0
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'low', count(*) FROM rows_in WHERE low < 0 HAVING count(*) > 0
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'close', count(*) FROM rows_in WHERE close < 0 HAVING count(*) > 0
  UNION ALL SELECT 'all_null_ticker', 'warning', ticker, NULL, NULL FROM stats WHERE n_priced = 0
  UNION ALL SELECT 'low_coverage', 'warning', ticker, NULL, n_close FROM stats
    WHERE n_close < 0.5::DOUBLE * (SELECT quantile_cont(n_close, 0.5) FROM stats)
  UNION ALL SELECT 'duplicate', 'warning', ticker, NULL, CAST(sum(c - 1) AS BIGINT) FROM copies GROUP BY ticker HAVING sum(c - 1) > 0
  UNION ALL SELECT 'outlier', 'warning', ticker, NULL, CAST(n_outlier AS BIGINT) FROM stats WHERE n_outlier > 0
)
SELECT * FROM found WHERE (SELECT count(*) FROM rows_in) > 0
UNION ALL
SELECT 'empty', 'critical', NULL, NULL, NULL WHERE (SELECT count(*) FROM rows_in) = 0"""

VALIDATE_DAILY = f"""WITH {PANEL_CTES}, {MEMBERS_CTE.format(universe='broad')},
rows_in AS (
  SELECT * FROM panel
  WHERE ticker IN (SELECT ticker FROM members) AND date > DATE '2024-06-28' AND date <= DATE '2024-07-31'
),
totals AS (
  SELECT count(DISTINCT ticker) AS n_tickers, (SELECT count(*) FROM members) AS e,
    sum(CASE WHEN coalesce(open, high, low, close) IS NULL THEN 1 ELSE 0 END) AS n_all_null,
    bool_or(date = DATE '2024-07-31') AS has_as_of
  FROM rows_in
),
copies AS (SELECT ticker, count(*) AS c FROM rows_in GROUP BY ticker, date, open, high, low, close, volume),
found AS (
  SELECT 'ticker_coverage' AS "check",
    CASE WHEN 100 * n_tickers > 95 * e THEN 'ok' WHEN 100 * n_tickers > 80 * e THEN 'warning' ELSE 'critical' END AS severity,
    CAST(NULL AS VARCHAR) AS ticker, CAST(NULL AS VARCHAR) AS column_name, CAST(n_tickers AS BIGINT) AS n
  FROM totals
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'open', count(*) FROM rows_in WHERE open < 0 HAVING count(*) > 0
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'high', count(*) FROM rows_in WHERE high < 0 HAVING count(*) > 0
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'low', count(*) FROM rows_in WHERE low < 0 HAVING count(*) > 0
  UNION ALL SELECT 'negative_price', 'warning', NULL, 'close', count(*) FROM rows_in WHERE close < 0 HAVING count(*) > 0
  UNION ALL SELECT 'all_null_rows', 'warning', NULL, NULL, CAST(n_all_null AS BIGINT) FROM totals WHERE n_all_null > 0
  UNION ALL SELECT 'duplicate', 'warning', ticker, NULL, CAST(sum(c - 1) AS BIGINT) FROM copies GROUP BY ticker HAVING sum(c - 1) > 0
  UNION ALL SELECT 'expected_date', 'critical', NULL, NULL, NULL FROM totals WHERE NOT has_as_of
)
SELECT * FROM found WHERE (SELECT count(*) FROM rows_in) > 0
UNION ALL
SELECT 'empty', 'critical', NULL, NULL, NULL WHERE (SELECT count(*) FROM rows_in) = 0"""

VALIDATE_STRICT = f"""WITH {PANEL_CTES},
per AS (
  SELECT ticker,
    coalesce(bool_or(open <= 0), false) AS r1, coalesce(bool_or(high <= 0), false) AS r2,
    coalesce(bool_or(low <= 0), false) AS r3, coalesce(bool_or(close <= 0), false) AS r4,
    coalesce(bool_or(high < low), false) AS r5,
    CAST(sum(CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_rows
  FROM panel GROUP BY ticker
),
verdict AS (
  SELECT ticker, n_null_rows,
    CASE WHEN r1 THEN 'non_positive_open' WHEN r2 THEN 'non_positive_high' WHEN r3 THEN 'non_positive_low'
         WHEN r4 THEN 'non_positive_close' WHEN r5 THEN 'high_below_low' END AS failure
  FROM per
)
SELECT ticker, failure IS NULL AS passed, failure, n_null_rows FROM verdict"""

VALIDATE_TIME_RANGE = f"""WITH {PANEL_CTES},
per AS (SELECT ticker, CAST(count(*) AS BIGINT) AS n_rows FROM panel GROUP BY ticker)
SELECT ticker, n_rows,
  n_rows / ((DATE '2025-12-31' - DATE '2020-01-02') * 252.0::DOUBLE / 365.0::DOUBLE) AS coverage,
  n_rows / ((DATE '2025-12-31' - DATE '2020-01-02') * 252.0::DOUBLE / 365.0::DOUBLE) >= 0.9::DOUBLE AS passed
FROM per"""

PANEL_SUMMARY = f"""WITH {CLEAN_CTES}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT ticker) AS BIGINT) AS n_tickers,
  min(date) AS first_date, max(date) AS last_date,
  count(*) / (252.0::DOUBLE * count(DISTINCT ticker)) AS years
FROM clean"""

OBSERVATION_STATS = f"""WITH {PANEL_CTES},
per AS (SELECT ticker, count(close) AS present, count(*) - count(close) AS missing FROM panel GROUP BY ticker),
stacked AS (
  SELECT 'present' AS measure, present AS v, present AS p FROM per
  UNION ALL SELECT 'missing' AS measure, missing AS v, present AS p FROM per
)
SELECT measure, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, CAST(min(v) AS DOUBLE) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, CAST(max(v) AS DOUBLE) AS max,
  CAST(sum(CASE WHEN p = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_all_missing
FROM stacked GROUP BY measure"""

COVERAGE_CTES = PANEL_CTES + """,
per AS (SELECT ticker, CAST(count(close) AS BIGINT) AS n_closes FROM panel GROUP BY ticker),
cov AS (SELECT ticker, n_closes, 100.0::DOUBLE * n_closes / nullif((SELECT max(n_closes) FROM per), 0) AS coverage_pct FROM per)"""

COVERAGE_BUCKETS = f"""WITH {COVERAGE_CTES}
SELECT CAST(count(*) AS BIGINT) AS n_tickers, avg(coverage_pct) AS mean, stddev_samp(coverage_pct) AS std,
  min(coverage_pct) AS min, quantile_cont(coverage_pct, 0.25) AS p25, quantile_cont(coverage_pct, 0.5) AS p50,
  quantile_cont(coverage_pct, 0.75) AS p75, max(coverage_pct) AS max,
  CAST(sum(CASE WHEN coverage_pct = 100 THEN 1 ELSE 0 END) AS BIGINT) AS n_full,
  CAST(sum(CASE WHEN coverage_pct >= 95 THEN 1 ELSE 0 END) AS BIGINT) AS n_95,
  CAST(sum(CASE WHEN coverage_pct < 50 THEN 1 ELSE 0 END) AS BIGINT) AS n_below_50
FROM cov"""

LOW_COVERAGE_TICKERS = f"""WITH {COVERAGE_CTES}
SELECT ticker, n_closes, coverage_pct FROM cov WHERE n_closes < 0.5::DOUBLE * (SELECT max(n_closes) FROM per)"""

# Decimal number as text, as the security-file cleaning reads it.
DECIMAL_RE = r"'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'"

CRSP_CLEAN_CTE = f"""crsp_clean AS (
  SELECT permno, CAST(date AS DATE) AS date, shrcd, exchcd,
    CASE WHEN regexp_matches(trim(siccd), {DECIMAL_RE}) THEN CAST(trunc(CAST(trim(siccd) AS DOUBLE)) AS BIGINT) END AS siccd,
    ticker, comnam, abs(prc) AS prc, vol,
    CASE WHEN regexp_matches(trim(ret), {DECIMAL_RE}) THEN CAST(trim(ret) AS DOUBLE) END AS ret,
    CASE WHEN regexp_matches(trim(dlret), {DECIMAL_RE}) THEN CAST(trim(dlret) AS DOUBLE) END AS dlret,
    shrout
  FROM crsp_daily WHERE exchcd IN (1, 2, 3)
)"""

CRSP_INGEST = f"""WITH {CRSP_CLEAN_CTE}
SELECT * FROM crsp_clean"""

NON_NUMERIC_CODES = f"""WITH stacked AS (
  SELECT 'siccd' AS column_name, siccd AS code FROM crsp_daily
  UNION ALL SELECT 'ret', ret FROM crsp_daily
  UNION ALL SELECT 'dlret', dlret FROM crsp_daily
)
SELECT column_name, code, CAST(count(*) AS BIGINT) AS n FROM stacked
WHERE code IS NOT NULL AND NOT regexp_matches(trim(code), {DECIMAL_RE})
GROUP BY column_name, code"""

NULL_RATES = f"""WITH {CRSP_CLEAN_CTE}
SELECT 'prc' AS column_name, 100.0::DOUBLE * sum(CASE WHEN prc IS NULL THEN 1 ELSE 0 END) / count(*) AS null_pct FROM crsp_clean
UNION ALL SELECT 'ret', 100.0::DOUBLE * sum(CASE WHEN ret IS NULL THEN 1 ELSE 0 END) / count(*) FROM crsp_clean
UNION ALL SELECT 'dlret', 100.0::DOUBLE * sum(CASE WHEN dlret IS NULL THEN 1 ELSE 0 END) / count(*) FROM crsp_clean
UNION ALL SELECT 'vol', 100.0::DOUBLE * sum(CASE WHEN vol IS NULL THEN 1 ELSE 0 END) / count(*) FROM crsp_clean
UNION ALL SELECT 'shrout', 100.0::DOUBLE * sum(CASE WHEN shrout IS NULL THEN 1 ELSE 0 END) / count(*) FROM crsp_clean"""

CRSP_SUMMARY = f"""WITH {CRSP_CLEAN_CTE}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT ticker) AS BIGINT) AS n_tickers,
  CAST(count(DISTINCT permno) AS BIGINT) AS n_permnos, min(date) AS first_date, max(date) AS last_date
FROM crsp_clean"""

VENDOR_INGEST = """SELECT regexp_replace(file_name, '\\.csv$', '') AS ticker, date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM vendor_daily WHERE date >= DATE '2023-01-01' AND date < DATE '2026-01-01'"""

LATEST_OBS_CTE = """latest_obs AS (
  SELECT series_id, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC) AS rk FROM macro_obs
  ) WHERE rk = 1
)"""

MACRO_INGEST = f"""WITH {LATEST_OBS_CTE}
SELECT obs_date AS date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, series_id FROM latest_obs"""

MACRO_GROUP_INGEST = f"""WITH {LATEST_OBS_CTE},
members AS (SELECT DISTINCT group_name, series_id FROM macro_groups)
SELECT m.group_name, m.series_id, o.obs_date AS date, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
FROM members m JOIN latest_obs o ON m.series_id = o.series_id"""

CONSTITUENTS_EXPORT = """SELECT symbol, company, sector, date_added FROM constituents"""

DOTTED_SYMBOLS = """SELECT DISTINCT symbol, replace(symbol, '.', ' ') AS broker_symbol FROM constituents WHERE contains(symbol, '.')"""

SECTOR_COUNTS = """WITH c AS (SELECT sector, CAST(count(*) AS BIGINT) AS n FROM constituents WHERE sector IS NOT NULL GROUP BY sector)
SELECT sector, n, CAST((SELECT count(*) FROM c) AS BIGINT) AS n_sectors FROM c"""

# The model table: ten features, forward return, label and the time-ordered split.
DATASET_CTES = FEATURE_CTES + """,
with_target AS (
  SELECT ticker, date, mom_5d, mom_21d, mom_63d, vol_21d, vol_63d, volume_ratio, dist_from_ma_21d, dist_from_ma_50d,
    mom_21_252, mom_1_21,
    lead(close, 1) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1 AS forward_return
  FROM feat
),
complete AS (
  SELECT *, CAST(forward_return > 0 AS INTEGER) AS target FROM with_target
  WHERE mom_5d IS NOT NULL AND mom_21d IS NOT NULL AND mom_63d IS NOT NULL AND vol_21d IS NOT NULL
    AND vol_63d IS NOT NULL AND volume_ratio IS NOT NULL AND dist_from_ma_21d IS NOT NULL
    AND dist_from_ma_50d IS NOT NULL AND mom_21_252 IS NOT NULL AND mom_1_21 IS NOT NULL AND forward_return IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY date, ticker NULLS FIRST) - 1 AS position, count(*) OVER () AS n_all FROM complete),
dataset AS (
  SELECT ticker, date, mom_5d, mom_21d, mom_63d, vol_21d, vol_63d, volume_ratio, dist_from_ma_21d, dist_from_ma_50d,
    mom_21_252, mom_1_21, forward_return, target,
    CASE WHEN position < floor(n_all * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split,
    position, n_all
  FROM numbered
)"""

SUPERVISED_DATASET = f"""WITH {DATASET_CTES}
SELECT ticker, date, mom_5d, mom_21d, mom_63d, vol_21d, vol_63d, volume_ratio, dist_from_ma_21d, dist_from_ma_50d,
  mom_21_252, mom_1_21, forward_return, target, split
FROM dataset"""

CLASS_BALANCE = f"""WITH {DATASET_CTES}
SELECT 'all' AS split, CAST(sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_down,
  CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_up, avg(CAST(target AS DOUBLE)) AS up_ratio
FROM dataset
UNION ALL
SELECT split, CAST(sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS BIGINT),
  CAST(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT), avg(CAST(target AS DOUBLE))
FROM dataset GROUP BY split"""

WALK_FORWARD_SPLITS = f"""WITH {DATASET_CTES},
total AS (SELECT count(*) AS n FROM dataset),
folds AS (
  SELECT CAST(i AS INTEGER) AS fold,
    CAST(floor(i * n * (1.0::DOUBLE - 0.6::DOUBLE - 0.1::DOUBLE) / 5.0::DOUBLE) AS BIGINT) AS lo,
    CAST(floor(n * 0.6::DOUBLE) AS BIGINT) AS n_train,
    CAST(floor(n * 0.1::DOUBLE) AS BIGINT) AS n_test, n
  FROM range(5) t(i), total
),
kept_folds AS (SELECT * FROM folds WHERE lo + n_train + n_test - 1 <= n - 1)
SELECT f.fold, f.n_train, f.n_test,
  (SELECT date FROM dataset WHERE position = f.lo) AS train_start,
  (SELECT date FROM dataset WHERE position = f.lo + f.n_train - 1) AS train_end,
  (SELECT date FROM dataset WHERE position = f.lo + f.n_train) AS test_start,
  (SELECT date FROM dataset WHERE position = f.lo + f.n_train + f.n_test - 1) AS test_end
FROM kept_folds f"""

STANDARDIZE = f"""WITH {DATASET_CTES},
s AS (
  SELECT avg(mom_5d) m1, stddev_pop(mom_5d) s1, avg(mom_21d) m2, stddev_pop(mom_21d) s2,
    avg(mom_63d) m3, stddev_pop(mom_63d) s3, avg(vol_21d) m4, stddev_pop(vol_21d) s4,
    avg(vol_63d) m5, stddev_pop(vol_63d) s5, avg(volume_ratio) m6, stddev_pop(volume_ratio) s6,
    avg(dist_from_ma_21d) m7, stddev_pop(dist_from_ma_21d) s7, avg(dist_from_ma_50d) m8, stddev_pop(dist_from_ma_50d) s8,
    avg(mom_21_252) m9, stddev_pop(mom_21_252) s9, avg(mom_1_21) m10, stddev_pop(mom_1_21) s10
  FROM dataset WHERE split = 'train'
)
SELECT ticker, date,
  (mom_5d - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS mom_5d,
  (mom_21d - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS mom_21d,
  (mom_63d - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS mom_63d,
  (vol_21d - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END AS vol_21d,
  (vol_63d - m5) / CASE WHEN s5 = 0 THEN 1 ELSE s5 END AS vol_63d,
  (volume_ratio - m6) / CASE WHEN s6 = 0 THEN 1 ELSE s6 END AS volume_ratio,
  (dist_from_ma_21d - m7) / CASE WHEN s7 = 0 THEN 1 ELSE s7 END AS dist_from_ma_21d,
  (dist_from_ma_50d - m8) / CASE WHEN s8 = 0 THEN 1 ELSE s8 END AS dist_from_ma_50d,
  (mom_21_252 - m9) / CASE WHEN s9 = 0 THEN 1 ELSE s9 END AS mom_21_252,
  (mom_1_21 - m10) / CASE WHEN s10 = 0 THEN 1 ELSE s10 END AS mom_1_21,
  forward_return, target, split
FROM dataset, s"""

SIGNAL_CLASSIFICATION_METRICS = f"""WITH {DATASET_CTES},
scored AS (
  SELECT split, target, CAST(mom_1_21 > 0 AS INTEGER) AS prediction,
    (rank() OVER o + count(*) OVER o) / 2.0::DOUBLE AS avg_rank
  FROM dataset WINDOW o AS (PARTITION BY split ORDER BY mom_1_21)
),
g AS (
  SELECT split, count(*) AS n,
    sum(CASE WHEN prediction = 1 AND target = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN prediction = 1 AND target = 0 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN prediction = 0 AND target = 1 THEN 1 ELSE 0 END) AS fn,
    sum(CASE WHEN prediction = target THEN 1 ELSE 0 END) AS correct,
    sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) AS pred_up,
    sum(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS p,
    sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS q,
    sum(CASE WHEN target = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM scored GROUP BY split
),
m AS (
  SELECT split, n, CAST(correct AS DOUBLE) / n AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
    CASE WHEN p > 0 AND q > 0 THEN (rank_sum - p * (p + 1) / 2.0::DOUBLE) / (CAST(p AS DOUBLE) * q) END AS roc_auc,
    CAST(pred_up AS DOUBLE) / n AS pct_predicted_up, CAST(p AS DOUBLE) / n AS pct_actual_up
  FROM g
)
SELECT split, CAST(n AS BIGINT) AS n_samples, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  roc_auc, pct_predicted_up, pct_actual_up
FROM m"""

FEATURE_CORRELATION = f"""WITH {FEATURE_CTES},
fwd AS (SELECT *, lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1 AS fwd_5 FROM feat),
stacked AS (
  SELECT 'mom_5d' AS feature, mom_5d AS x, fwd_5 AS y FROM fwd
  UNION ALL SELECT 'mom_21d', mom_21d, fwd_5 FROM fwd
  UNION ALL SELECT 'mom_63d', mom_63d, fwd_5 FROM fwd
  UNION ALL SELECT 'vol_21d', vol_21d, fwd_5 FROM fwd
  UNION ALL SELECT 'vol_63d', vol_63d, fwd_5 FROM fwd
  UNION ALL SELECT 'volume_ratio', volume_ratio, fwd_5 FROM fwd
  UNION ALL SELECT 'dist_from_ma_21d', dist_from_ma_21d, fwd_5 FROM fwd
  UNION ALL SELECT 'dist_from_ma_50d', dist_from_ma_50d, fwd_5 FROM fwd
  UNION ALL SELECT 'mom_21_252', mom_21_252, fwd_5 FROM fwd
  UNION ALL SELECT 'mom_1_21', mom_1_21, fwd_5 FROM fwd
),
pairs AS (SELECT * FROM stacked WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT feature,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation,
  CAST(count(*) AS BIGINT) AS n_pairs
FROM pairs GROUP BY feature"""

BACKFILL = f"""WITH {CLEAN_CTES.replace('FROM panel)', "FROM panel WHERE ticker IN (SELECT DISTINCT upper(trim(symbol)) FROM universe_members WHERE universe = 'broad') AND date BETWEEN DATE '2020-01-02' AND DATE '2025-12-31')")}
SELECT ticker, date, open, high, low, close, volume, ret, outliers FROM clean"""

DAILY_VALIDATION_STREAM = f"""WITH {PANEL_CTES}, {MEMBERS_CTE.format(universe='broad')},
rows_in AS (SELECT * FROM panel WHERE ticker IN (SELECT ticker FROM members)),
per_day AS (
  SELECT date, count(DISTINCT ticker) AS n_tickers, (SELECT count(*) FROM members) AS e,
    sum(CASE WHEN coalesce(open, high, low, close) IS NULL THEN 1 ELSE 0 END) AS n_all_null,
    sum(CASE WHEN open < 0 THEN 1 ELSE 0 END) AS neg_open,
    sum(CASE WHEN high < 0 THEN 1 ELSE 0 END) AS neg_high,
    sum(CASE WHEN low < 0 THEN 1 ELSE 0 END) AS neg_low,
    sum(CASE WHEN close < 0 THEN 1 ELSE 0 END) AS neg_close
  FROM rows_in GROUP BY date
),
copies AS (SELECT ticker, date, count(*) AS c FROM rows_in GROUP BY ticker, date, open, high, low, close, volume)
SELECT date, 'ticker_coverage' AS "check",
  CASE WHEN 100 * n_tickers > 95 * e THEN 'ok' WHEN 100 * n_tickers > 80 * e THEN 'warning' ELSE 'critical' END AS severity,
  CAST(NULL AS VARCHAR) AS ticker, CAST(NULL AS VARCHAR) AS column_name, CAST(n_tickers AS BIGINT) AS n
FROM per_day
UNION ALL SELECT date, 'negative_price', 'warning', NULL, 'open', CAST(neg_open AS BIGINT) FROM per_day WHERE neg_open > 0
UNION ALL SELECT date, 'negative_price', 'warning', NULL, 'high', CAST(neg_high AS BIGINT) FROM per_day WHERE neg_high > 0
UNION ALL SELECT date, 'negative_price', 'warning', NULL, 'low', CAST(neg_low AS BIGINT) FROM per_day WHERE neg_low > 0
UNION ALL SELECT date, 'negative_price', 'warning', NULL, 'close', CAST(neg_close AS BIGINT) FROM per_day WHERE neg_close > 0
UNION ALL SELECT date, 'all_null_rows', 'warning', NULL, NULL, CAST(n_all_null AS BIGINT) FROM per_day WHERE n_all_null > 0
UNION ALL SELECT date, 'duplicate', 'warning', ticker, NULL, CAST(sum(c - 1) AS BIGINT) FROM copies
  GROUP BY date, ticker HAVING sum(c - 1) > 0"""

# Latest intraday landing per series; a bar size is part of the ticker until the end.
INTRADAY_PANEL_CTES = f"""panel AS (
  SELECT ticker, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {LANDING_ORDER}) AS rn
    FROM (
      SELECT *, bar_time AS date,
        CASE WHEN sec_type = 'CASH' THEN symbol || coalesce(currency, 'USD') ELSE symbol END || '|' || bar_size AS ticker
      FROM broker_intraday
    )
  ) WHERE rn = 1
)"""

INTRADAY_BARS = f"""WITH {FEATURE_CTES.replace(PANEL_CTES, INTRADAY_PANEL_CTES)}
SELECT split_part(ticker, '|', 1) AS ticker, split_part(ticker, '|', 2) AS bar_size, date AS bar_time,
  * EXCLUDE (ticker, date) FROM feat"""

# Common shares with delisting returns, and momentum as the product of returns; the column names are those of the daily book.
SHARE_MOMENTUM_CTES = f"""shares AS (
  SELECT permno AS ticker, CAST(date AS DATE) AS date,
    (1 + coalesce(CASE WHEN regexp_matches(trim(ret), {DECIMAL_RE}) THEN CAST(trim(ret) AS DOUBLE) END, 0))
    * (1 + coalesce(CASE WHEN regexp_matches(trim(dlret), {DECIMAL_RE}) THEN CAST(trim(dlret) AS DOUBLE) END, 0)) - 1 AS ret
  FROM crsp_daily WHERE exchcd IN (1, 2, 3) AND shrcd IN (10, 11)
  QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY file_name DESC) = 1
),
feat AS (
  SELECT ticker, date, ret,
    CASE WHEN row_number() OVER w > 252
      THEN product(1 + ret) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 251 PRECEDING AND 21 PRECEDING) - 1
    END AS mom_21_252
  FROM shares WINDOW w AS (PARTITION BY ticker ORDER BY date)
)"""

CRSP_MOMENTUM_BACKTEST = f"""WITH {WEEKLY_CTES.replace(FEATURE_CTES, SHARE_MOMENTUM_CTES)}
SELECT scheme, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_periods,
  product(1 + net_ret) - 1 AS total_return, stddev_samp(net_ret) * sqrt(52.0::DOUBLE) AS ann_vol
FROM weekly_net GROUP BY scheme, year(date)"""

MACRO_BETAS = f"""WITH {CLEAN_CTES}, {LATEST_OBS_CTE},
spans AS (
  SELECT series_id, lag(obs_date) OVER w AS since, obs_date AS span_end, value - lag(value) OVER w AS change
  FROM latest_obs WHERE value IS NOT NULL AND NOT isnan(value)
  WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
),
moves AS (
  SELECT c.ticker, s.series_id, product(1 + c.ret) - 1 AS ret, any_value(s.change) AS change
  FROM clean c JOIN spans s ON c.date > s.since AND c.date <= s.span_end
  WHERE c.ret IS NOT NULL GROUP BY c.ticker, s.series_id, s.span_end
)
SELECT ticker, series_id, CAST(count(*) AS BIGINT) AS n_obs,
  CASE WHEN min(change) < max(change) THEN covar_samp(ret, change) / var_samp(change) END AS beta,
  CASE WHEN min(change) < max(change) AND min(ret) < max(ret)
    THEN covar_samp(ret, change) / (stddev_samp(ret) * stddev_samp(change)) END AS correlation
FROM moves GROUP BY ticker, series_id"""

SECTOR_ATTRIBUTION = f"""WITH {WEEKLY_CTES},
sectors AS (
  SELECT replace(upper(trim(symbol)), '.', ' ') AS ticker, min(lower(trim(sector))) AS sector
  FROM constituents WHERE trim(sector) <> '' GROUP BY 1
)
SELECT scheme, date, coalesce(sector, 'unknown') AS sector,
  CAST(count(CASE WHEN w <> 0 THEN 1 END) AS BIGINT) AS n_positions,
  coalesce(sum(CASE WHEN w > 0 THEN w END), 0.0::DOUBLE) AS long_weight,
  coalesce(sum(CASE WHEN w < 0 THEN w END), 0.0::DOUBLE) AS short_weight,
  coalesce(sum(w * period_ret - 0.001::DOUBLE * turnover), 0.0::DOUBLE) AS net_ret
FROM pos LEFT JOIN sectors USING (ticker) GROUP BY scheme, date, coalesce(sector, 'unknown')"""

REBALANCE_ORDERS = f"""WITH {HOLDINGS_CTES},
book AS (
  SELECT h.ticker, h.date, h.w_eq, f.close FROM holdings h LEFT JOIN feat f ON h.ticker = f.ticker AND h.date = f.date
  WHERE isodow(h.date) = 2
),
grid AS (
  SELECT t.ticker, d.date FROM (SELECT DISTINCT ticker FROM book WHERE ticker IS NOT NULL) t, (SELECT DISTINCT date FROM book) d
),
wanted AS (
  SELECT g.ticker, g.date, b.close AS price,
    CASE WHEN b.ticker IS NULL THEN 0 WHEN b.close > 0 THEN CAST(trunc(b.w_eq * 1000000.0::DOUBLE / b.close) AS BIGINT) END AS shares
  FROM grid g LEFT JOIN book b ON g.ticker = b.ticker AND g.date = b.date
),
targets AS (
  SELECT ticker, date, price, coalesce(last_value(shares IGNORE NULLS) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS target
  FROM wanted
)
SELECT date, ticker, quantity, target, price FROM (
  SELECT *, target - lag(target, 1, 0) OVER (PARTITION BY ticker ORDER BY date) AS quantity FROM targets
) WHERE quantity <> 0"""

TREND_FOLLOWING_BACKTEST = f"""WITH {FEATURE_CTES},
days AS (
  SELECT ticker, date, ret, lag(mom_21_252) OVER w AS trend, lag(vol_63d) OVER w AS vol,
    last_value(CASE WHEN isodow(date) = 2 THEN date END IGNORE NULLS) OVER w AS week
  FROM feat WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
starts AS (
  SELECT *, count(*) OVER (PARTITION BY date) AS n FROM days WHERE isodow(date) = 2 AND trend IS NOT NULL AND vol > 0.0001
),
periods AS (SELECT ticker, week, product(1 + coalesce(ret, 0)) - 1 AS period_ret FROM days WHERE week IS NOT NULL GROUP BY ticker, week),
positions AS (
  SELECT s.ticker, s.date, sign(s.trend) * 0.1::DOUBLE / s.vol / s.n AS w, p.period_ret
  FROM starts s JOIN periods p ON s.ticker IS NOT DISTINCT FROM p.ticker AND s.date = p.week
),
costed AS (SELECT *, abs(w - lag(w, 1, 0.0::DOUBLE) OVER (PARTITION BY ticker ORDER BY date)) AS change FROM positions),
weeks AS (
  SELECT date, CAST(count(CASE WHEN w > 0 THEN 1 END) AS BIGINT) AS n_long, CAST(count(CASE WHEN w < 0 THEN 1 END) AS BIGINT) AS n_short,
    sum(abs(w)) AS gross, sum(w * period_ret - 0.001::DOUBLE * change) AS net_ret
  FROM costed GROUP BY date
)
SELECT *, product(1 + net_ret) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity FROM weeks"""

PORTFOLIO_RISK = f"""WITH {HOLDINGS_CTES},
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM feat)),
book AS (SELECT h.*, c.day AS until FROM holdings h JOIN calendar c USING (date) WHERE isodow(date) = 2),
replayed AS (
  SELECT b.date, c.day, sum(coalesce(b.w_eq, 0) * coalesce(f.ret, 0)) AS equal, sum(coalesce(b.w_stdz, 0) * coalesce(f.ret, 0)) AS zscore
  FROM book b JOIN calendar c ON c.day BETWEEN b.until - 252 AND b.until - 1
  LEFT JOIN feat f ON f.ticker IS NOT DISTINCT FROM b.ticker AND f.date = c.date
  GROUP BY b.date, c.day
),
stacked AS (SELECT 'equal' AS scheme, date, equal AS ret FROM replayed UNION ALL SELECT 'zscore', date, zscore FROM replayed)
SELECT scheme, date, CAST(count(*) AS BIGINT) AS n_days, stddev_samp(ret) * sqrt(252.0::DOUBLE) AS ann_vol,
  -quantile_cont(ret, 0.05) AS var_95, min(ret) AS worst_ret
FROM stacked GROUP BY scheme, date"""

VOLATILITY_FORECAST = f"""WITH {FEATURE_CTES},
ahead AS (
  SELECT ticker, date, vol_21d, vol_63d, lead(vol_21d, 21) OVER w AS later_vol, lead(date, 21) OVER w AS later_date
  FROM feat WHERE ticker IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY date, ticker) AS k, count(*) OVER () AS n
  FROM ahead WHERE vol_21d > 0.0001 AND vol_63d > 0.0001 AND later_vol > 0.0001
),
divided AS (SELECT *, CASE WHEN k <= floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split FROM numbered),
known AS (
  SELECT ln(vol_21d) AS a, ln(vol_63d) AS b, ln(later_vol) AS y FROM divided
  WHERE split = 'train' AND later_date < (SELECT min(date) FROM divided WHERE split = 'test')
),
sums AS (
  SELECT avg(a) AS ma, avg(b) AS mb, avg(y) AS my, var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab,
    covar_pop(a, y) AS ay, covar_pop(b, y) AS "by" FROM known
),
slopes AS (SELECT *, (ay * bb - "by" * ab) / (aa * bb - ab * ab) AS sa, ("by" * aa - ay * ab) / (aa * bb - ab * ab) AS sb FROM sums)
SELECT ticker, date, split, later_vol, exp(my + sa * (ln(vol_21d) - ma) + sb * (ln(vol_63d) - mb)) AS forecast FROM divided, slopes"""

REGIME_PERFORMANCE = f"""WITH {WEEKLY_CTES}, {LATEST_OBS_CTE},
observed AS (SELECT series_id, obs_date, value FROM latest_obs WHERE value IS NOT NULL AND NOT isnan(value)),
newest AS (
  SELECT s.series_id, w.date, max(o.obs_date) AS obs_date
  FROM (SELECT DISTINCT date FROM weekly_net) w, (SELECT DISTINCT series_id FROM observed) s, observed o
  WHERE o.series_id = s.series_id AND o.obs_date < w.date GROUP BY s.series_id, w.date
),
compared AS (
  SELECT n.series_id, n.date, o.value AS new_value, (
    SELECT max_by(p.value, p.obs_date) FROM observed p WHERE p.series_id = n.series_id AND p.obs_date <= n.obs_date - 365) AS old_value
  FROM newest n JOIN observed o USING (series_id, obs_date)
),
regimes AS (
  SELECT series_id, date, CASE WHEN new_value > old_value THEN 'rising' WHEN new_value < old_value THEN 'falling' ELSE 'flat' END AS regime
  FROM compared WHERE old_value IS NOT NULL
)
SELECT series_id, regime, scheme, CAST(count(*) AS BIGINT) AS n_weeks, avg(net_ret) AS mean_ret, product(1 + net_ret) - 1 AS total_return,
  stddev_samp(net_ret) * sqrt(52.0::DOUBLE) AS ann_vol
FROM regimes JOIN weekly_net USING (date) GROUP BY series_id, regime, scheme"""

REFETCH_LIST = f"""WITH {PANEL_CTES},
stocks AS (SELECT ticker, date, close FROM panel WHERE sec_type = 'STK' AND ticker IS NOT NULL),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM stocks GROUP BY ticker),
trading AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day FROM (
    SELECT d.date FROM (SELECT date, count(*) AS n FROM stocks GROUP BY date) d JOIN spans s ON d.date BETWEEN s.first AND s.last
    GROUP BY d.date, d.n HAVING 2 * d.n > count(*))
),
missing AS (
  SELECT s.ticker, t.date, t.day, k.ticker IS NULL AS absent,
    t.day - row_number() OVER (PARTITION BY s.ticker ORDER BY t.day) AS stretch
  FROM spans s JOIN trading t ON t.date BETWEEN s.first AND s.last
  LEFT JOIN stocks k ON k.ticker = s.ticker AND k.date = t.date WHERE k.close IS NULL
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, CAST(count(CASE WHEN absent THEN 1 END) AS BIGINT) AS n_absent,
  CAST(count(CASE WHEN NOT absent THEN 1 END) AS BIGINT) AS n_unpriced
FROM missing GROUP BY ticker, stretch"""

CRSP_MARKET_INDEX = f"""WITH {CRSP_CLEAN_CTE.replace("FROM crsp_daily", ", file_name FROM crsp_daily")},
shares AS (
  SELECT permno, date, prc * shrout AS worth, (1 + coalesce(ret, 0)) * (1 + coalesce(dlret, 0)) - 1 AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY file_name DESC) AS rn FROM crsp_clean WHERE shrcd IN (10, 11)
  ) WHERE rn = 1
),
capped AS (SELECT *, lag(worth) OVER (PARTITION BY permno ORDER BY date) AS cap FROM shares),
per_date AS (
  SELECT date, CAST(count(*) AS BIGINT) AS n_securities, sum(cap * r) / sum(cap) AS vw_ret, avg(r) AS ew_ret
  FROM capped WHERE cap > 0 AND NOT isnan(cap) GROUP BY date
)
SELECT *, product(1 + vw_ret) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level FROM per_date"""

TICKER_HISTORY = f"""WITH {CRSP_CLEAN_CTE.replace("FROM crsp_daily", ", file_name FROM crsp_daily")},
named AS (
  SELECT permno, date, upper(trim(ticker)) AS ticker, comnam FROM (
    SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY file_name DESC) AS rn FROM crsp_clean
  ) WHERE rn = 1 AND trim(ticker) <> ''
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY permno ORDER BY date) - row_number() OVER (PARTITION BY permno, ticker ORDER BY date) AS stretch
  FROM named
)
SELECT permno, ticker, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_days, max_by(comnam, date) AS company,
  (SELECT count(DISTINCT o.permno) FROM named o WHERE o.ticker = numbered.ticker) > 1 AS reused
FROM numbered GROUP BY permno, ticker, stretch"""

QUERIES = {
    "normalize_broker_bars": NORMALIZE_BROKER_BARS,
    "instrument_ids": INSTRUMENT_IDS,
    "conflicting_bars": CONFLICTING_BARS,
    "process_prices": PROCESS_PRICES,
    "feature_panel": FEATURE_PANEL,
    "portfolio_holdings": PORTFOLIO_HOLDINGS,
    "rank_weight_portfolio": RANK_WEIGHT_PORTFOLIO,
    "weekly_ticker_returns": WEEKLY_TICKER_RETURNS,
    "long_short_backtest": LONG_SHORT_BACKTEST,
    "equity_curve": EQUITY_CURVE,
    "portfolio_turnover": PORTFOLIO_TURNOVER,
    "exposure_check": EXPOSURE_CHECK,
    "equity_universe": EQUITY_UNIVERSE,
    "validate_backfill": VALIDATE_BACKFILL,
    "validate_daily": VALIDATE_DAILY,
    "validate_strict": VALIDATE_STRICT,
    "validate_time_range": VALIDATE_TIME_RANGE,
    "panel_summary": PANEL_SUMMARY,
    "observation_stats": OBSERVATION_STATS,
    "coverage_buckets": COVERAGE_BUCKETS,
    "low_coverage_tickers": LOW_COVERAGE_TICKERS,
    "crsp_ingest": CRSP_INGEST,
    "non_numeric_codes": NON_NUMERIC_CODES,
    "null_rates": NULL_RATES,
    "crsp_summary": CRSP_SUMMARY,
    "vendor_ingest": VENDOR_INGEST,
    "macro_ingest": MACRO_INGEST,
    "macro_group_ingest": MACRO_GROUP_INGEST,
    "constituents_export": CONSTITUENTS_EXPORT,
    "dotted_symbols": DOTTED_SYMBOLS,
    "sector_counts": SECTOR_COUNTS,
    "supervised_dataset": SUPERVISED_DATASET,
    "class_balance": CLASS_BALANCE,
    "walk_forward_splits": WALK_FORWARD_SPLITS,
    "standardize": STANDARDIZE,
    "signal_classification_metrics": SIGNAL_CLASSIFICATION_METRICS,
    "feature_correlation": FEATURE_CORRELATION,
    "backfill": BACKFILL,
    "bars_upsert_stream": NORMALIZE_BROKER_BARS,
    "daily_validation_stream": DAILY_VALIDATION_STREAM,
    "intraday_bars": INTRADAY_BARS,
    "crsp_momentum_backtest": CRSP_MOMENTUM_BACKTEST,
    "macro_betas": MACRO_BETAS,
    "sector_attribution": SECTOR_ATTRIBUTION,
    "rebalance_orders": REBALANCE_ORDERS,
    "trend_following_backtest": TREND_FOLLOWING_BACKTEST,
    "portfolio_risk": PORTFOLIO_RISK,
    "volatility_forecast": VOLATILITY_FORECAST,
    "regime_performance": REGIME_PERFORMANCE,
    "refetch_list": REFETCH_LIST,
    "crsp_market_index": CRSP_MARKET_INDEX,
    "ticker_history": TICKER_HISTORY,
}


def reference_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return dict(QUERIES)
