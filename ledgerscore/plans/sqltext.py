"""DuckDB SQL fragments shared by the result SQL of the queries.

The result SQL states what a query returns in plain single-node SQL over
views named after the tables; tests run it in DuckDB and compare results.
"""

from __future__ import annotations


def strict_time(col: str, allow_z: bool = True) -> str:
    """Timestamp of yyyy-MM-ddTHH:mm:ss text (optionally ending in Z), else NULL."""
    z = "Z?" if allow_z else ""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}{z}') "
            f"AND substr({col}, 18, 2) < '60' "
            f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%dT%H:%M:%S') END)")


def loose_time(col: str) -> str:
    """As :func:`strict_time`, also accepting a space between date and time."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?') "
            f"AND substr({col}, 18, 2) < '60' "
            f"THEN try_strptime(replace(substr({col}, 1, 19), ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END)")


def nan_null(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def floor_days(start: str, end: str) -> str:
    """Whole days from start to end, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


FACTS = f"""facts AS (
  SELECT customer_id, {strict_time('transaction_start_time')} AS t, {nan_null('amount')} AS amount
  FROM payments)"""

ACTIVITY = """activity AS (
  SELECT customer_id, max(t) AS last_time, count(*) AS n_rows, count(t) AS n_times,
         avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount
  FROM facts GROUP BY customer_id)"""

RFMS_FIXED = f"""rfms AS (
  SELECT customer_id, {floor_days('last_time', "TIMESTAMP '2025-01-01 00:00:00'")} AS recency,
         n_times AS frequency, mean_amount AS monetary_value, coalesce(std_amount, 0.0) AS std_deviation
  FROM activity WHERE customer_id IS NOT NULL)"""

ZSCORES = """stats AS (
  SELECT avg(recency) AS mr, stddev_samp(recency) AS sr, avg(frequency) AS mf, stddev_samp(frequency) AS sf,
         avg(monetary_value) AS mm, stddev_samp(monetary_value) AS sm,
         avg(std_deviation) AS ms, stddev_samp(std_deviation) AS ss FROM rfms),
z AS (
  SELECT r.*,
    CASE WHEN sr > 0 THEN (recency - mr) / sr END AS z_recency,
    CASE WHEN sf > 0 THEN (frequency - mf) / sf END AS z_frequency,
    CASE WHEN sm > 0 THEN (monetary_value - mm) / sm END AS z_monetary,
    CASE WHEN ss > 0 THEN (std_deviation - ms) / ss END AS z_std
  FROM rfms r, stats),
scored AS (SELECT *, z_frequency + z_monetary + z_std - z_recency AS rfms_score FROM z)"""

LABELLED = """thr AS (SELECT quantile_cont(rfms_score, 0.2) AS threshold FROM scored WHERE rfms_score IS NOT NULL),
labelled AS (
  SELECT customer_id, recency, frequency, monetary_value, std_deviation,
         CAST(CASE WHEN rfms_score <= threshold THEN 1 ELSE 0 END AS INTEGER) AS default_proxy
  FROM scored, thr)"""

FEATURE_LONG = """long AS (
  SELECT 'Recency' AS feature, CAST(recency AS DOUBLE) AS x, default_proxy AS y FROM src
  UNION ALL SELECT 'Frequency', CAST(frequency AS DOUBLE), default_proxy FROM src
  UNION ALL SELECT 'Monetary_Value', monetary_value, default_proxy FROM src
  UNION ALL SELECT 'Std_Deviation', std_deviation, default_proxy FROM src)"""

QUARTILE_BINS = """edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e
  FROM long WHERE x IS NOT NULL GROUP BY feature),
bins AS (
  SELECT feature, CAST(i - 1 AS INTEGER) AS bin, e[i] AS lo, e[i + 1] AS hi, e
  FROM edges, range(1, len(e)) AS r(i)),
assigned AS (
  SELECT l.feature, l.x, l.y,
         CAST(len(list_filter(e[2:len(e) - 1], lambda v: v < l.x)) AS INTEGER) AS bin
  FROM long l JOIN edges d ON l.feature = d.feature
  WHERE l.x IS NOT NULL AND len(e) >= 2)"""
