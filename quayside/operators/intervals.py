"""Time-interval analytics: berth occupancy, overlapping calls, peak concurrency, queues.

Each interval is clipped to the calendar buckets (days or months) it covers. Sweeps then run
within (key, bucket): start and end events are summed per instant, and a running sum over the
instants gives how many intervals contain each instant. A bucket holds at most one event row
per second of its span, so no window partition grows with the traffic of a busy berth or
terminal; busy keys are spread over many buckets and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.sql_views import PARSED_CURRENT_BERTHINGS_SQL



def berth_intervals(current: DataFrame) -> DataFrame:
    """Calls with valid berthing and unberthing times, unberthing later: ``[start, end)``."""
    return (current.where(F.col("Data_Atracacao").isNotNull()
                          & F.col("Data_Desatracacao").isNotNull()
                          & (F.col("Data_Desatracacao") > F.col("Data_Atracacao")))
            .select("IDAtracacao", "CDTUP", "IDBerco",
                    F.col("Data_Atracacao").alias("start"),
                    F.col("Data_Desatracacao").alias("end")))


def clip_to_buckets(intervals: DataFrame, unit: str) -> DataFrame:
    """One row per interval and ``unit`` bucket (``day`` or ``month``) it overlaps.

    Adds ``bucket`` (DATE of the bucket's first day), ``bucket_start``/``bucket_end``
    (``TIMESTAMP_NTZ``) and the interval clipped to the bucket, ``cstart``/``cend``.
    """
    last = F.col("end") - F.expr("INTERVAL 1 SECOND")
    if unit == "day":
        buckets = F.sequence(F.to_date("start"), F.to_date(last))
        step_end = F.date_add("bucket", 1)
    elif unit == "month":
        buckets = F.sequence(F.trunc(F.to_date("start"), "month"),
                             F.trunc(F.to_date(last), "month"), F.expr("INTERVAL 1 MONTH"))
        step_end = F.add_months("bucket", 1)
    else:
        raise ValueError(f"unknown bucket unit {unit!r}")
    return (intervals.withColumn("bucket", F.explode(buckets))
            .withColumn("bucket_start", F.col("bucket").cast("timestamp_ntz"))
            .withColumn("bucket_end", step_end.cast("timestamp_ntz"))
            .withColumn("cstart", F.greatest("start", "bucket_start"))
            .withColumn("cend", F.least("end", "bucket_end")))


def _sweep(clipped: DataFrame, keys: list[str],
           extra_points: DataFrame | None = None) -> DataFrame:
    """Depth (intervals containing the instant) at every event instant of each bucket.

    ``clipped`` has ``keys``, ``bucket``, ``cstart`` and ``cend``. ``extra_points`` adds
    instants (``keys``, ``bucket``, ``ts``) where the depth is wanted without an event.
    Returns ``keys``, ``bucket``, ``ts``, ``depth`` and ``next_ts`` (next instant or NULL).
    """
    events = (clipped.select(*keys, "bucket", F.col("cstart").alias("ts"), F.lit(1).alias("d"))
              .unionByName(clipped.select(*keys, "bucket", F.col("cend").alias("ts"),
                                          F.lit(-1).alias("d"))))
    if extra_points is not None:
        events = events.unionByName(extra_points.select(*keys, "bucket", "ts",
                                                        F.lit(0).alias("d")))
    per_instant = events.groupBy(*keys, "bucket", "ts").agg(F.sum("d").alias("d"))
    ordered = Window.partitionBy(*keys, "bucket").orderBy("ts")
    return per_instant.select(
        *keys, "bucket", "ts",
        F.sum("d").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("depth"),
        F.lead("ts").over(ordered).alias("next_ts"))


def _seconds(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b)


def berth_occupancy(current: DataFrame) -> DataFrame:
    """Monthly occupied seconds (union of calls, no double counting), calls and utilisation
    of each berth."""
    clipped = clip_to_buckets(berth_intervals(current), "month")
    calls = clipped.groupBy("IDBerco", "bucket").agg(F.count(F.lit(1)).alias("n_calls"))
    swept = _sweep(clipped, ["IDBerco"])
    occupied = (swept.where((F.col("depth") > 0) & F.col("next_ts").isNotNull())
                .groupBy("IDBerco", "bucket")
                .agg(F.sum(_seconds(F.col("ts"), F.col("next_ts"))).alias("occupied_seconds")))
    month_seconds = _seconds(F.col("bucket").cast("timestamp_ntz"),
                             F.add_months("bucket", 1).cast("timestamp_ntz"))
    return (calls.join(occupied, ["IDBerco", "bucket"], "left")
            .select("IDBerco", F.col("bucket").alias("month_start"),
                    F.coalesce("occupied_seconds", F.lit(0)).cast("bigint")
                    .alias("occupied_seconds"),
                    F.col("n_calls").cast("bigint"),
                    (F.coalesce("occupied_seconds", F.lit(0)) / month_seconds)
                    .alias("utilisation")))


def max_concurrent_vessels(current: DataFrame) -> DataFrame:
    """Peak number of a terminal's calls at berth at one instant, per calendar day."""
    clipped = clip_to_buckets(berth_intervals(current), "day")
    swept = _sweep(clipped, ["CDTUP"])
    return (swept.where(F.col("ts") < F.date_add("bucket", 1).cast("timestamp_ntz"))
            .groupBy("CDTUP", F.col("bucket").alias("day"))
            .agg(F.max("depth").cast("bigint").alias("peak_vessels"))
            .where(F.col("peak_vessels") >= 1))


def berth_overlaps(current: DataFrame) -> DataFrame:
    """Pairs of calls at the same berth whose intervals share more than zero seconds.

    Each pair is found once, on the day the later call starts (ties broken by id): that call
    is looked up, by (berth, day), among the calls covering that day. Only calls that share a
    berth-day meet, so the work follows the overlapping pairs, not all pairs of a berth.
    """
    intervals = berth_intervals(current)
    covering = clip_to_buckets(intervals, "day").select(
        "IDBerco", "bucket", F.col("IDAtracacao").alias("id_a"),
        F.col("start").alias("start_a"), F.col("end").alias("end_a"))
    starting = intervals.select(
        "IDBerco", F.to_date("start").alias("bucket"), F.col("IDAtracacao").alias("id_b"),
        F.col("start").alias("start_b"), F.col("end").alias("end_b"))
    pairs = covering.join(starting, ["IDBerco", "bucket"]).where(
        ((F.col("start_a") < F.col("start_b"))
         | ((F.col("start_a") == F.col("start_b")) & (F.col("id_a") < F.col("id_b"))))
        & (F.col("start_b") < F.col("end_a")))
    overlap = _seconds(F.col("start_b"), F.least("end_a", "end_b"))
    return pairs.select("IDBerco", F.least("id_a", "id_b").alias("id_a"),
                        F.greatest("id_a", "id_b").alias("id_b"),
                        overlap.alias("overlap_seconds"))


def waiting_queue_at_arrival(current: DataFrame) -> DataFrame:
    """For each arrival, the other calls at the terminal that had arrived and not yet berthed.

    Waiting intervals ``[arrival, berthing)`` are swept per terminal and day, with each
    arrival instant added as a point; the depth there, minus the call itself when it is
    waiting, is its queue length.
    """
    arrivals = current.where(F.col("Data_Chegada").isNotNull()).select(
        "IDAtracacao", "CDTUP", "Data_Chegada", "Data_Atracacao")
    waiting = (arrivals.where(F.col("Data_Atracacao") > F.col("Data_Chegada"))
               .select("CDTUP", F.col("Data_Chegada").alias("start"),
                       F.col("Data_Atracacao").alias("end")))
    clipped = clip_to_buckets(waiting, "day")
    points = arrivals.select("CDTUP", F.to_date("Data_Chegada").alias("bucket"),
                             F.col("Data_Chegada").alias("ts"))
    depth = _sweep(clipped, ["CDTUP"], points).select("CDTUP", "bucket", "ts", "depth")
    self_waiting = F.when(F.col("Data_Atracacao") > F.col("Data_Chegada"), 1).otherwise(0)
    return (arrivals.withColumn("bucket", F.to_date("Data_Chegada"))
            .withColumn("ts", F.col("Data_Chegada"))
            .join(depth, ["CDTUP", "bucket", "ts"])
            .select("IDAtracacao", "CDTUP", "Data_Chegada",
                    (F.col("depth") - self_waiting).cast("bigint").alias("queue_length")))


_INTERVALS = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """,
iv AS (
  SELECT IDAtracacao, CDTUP, IDBerco, Data_Atracacao AS s, Data_Desatracacao AS e
  FROM current_parsed
  WHERE Data_Atracacao IS NOT NULL AND Data_Desatracacao IS NOT NULL
    AND Data_Desatracacao > Data_Atracacao
)"""

# Pairs of calls at the same berth sharing time (brute-force self-join).
BERTH_OVERLAPS_SQL = _INTERVALS + """
SELECT a.IDBerco, a.IDAtracacao AS id_a, b.IDAtracacao AS id_b,
  date_diff('second', greatest(a.s, b.s), least(a.e, b.e)) AS overlap_seconds
FROM iv a JOIN iv b ON a.IDBerco = b.IDBerco AND a.IDAtracacao < b.IDAtracacao
WHERE a.s < b.e AND b.s < a.e"""

# Monthly occupied time (union of intervals) and calls per berth.
BERTH_OCCUPANCY_SQL = _INTERVALS + """,
m AS (
  SELECT IDBerco, IDAtracacao, CAST(mon AS DATE) AS month_start,
    greatest(s, mon) AS cs, least(e, mon + INTERVAL 1 MONTH) AS ce
  FROM iv, unnest(generate_series(date_trunc('month', s),
                                  date_trunc('month', e - INTERVAL 1 SECOND),
                                  INTERVAL 1 MONTH)) AS t(mon)
),
ordered AS (
  SELECT *, max(ce) OVER (PARTITION BY IDBerco, month_start ORDER BY cs, ce
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM m
),
islands AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR prev_end < cs THEN 1 ELSE 0 END)
    OVER (PARTITION BY IDBerco, month_start ORDER BY cs, ce ROWS UNBOUNDED PRECEDING) AS island
  FROM ordered
),
lengths AS (
  SELECT IDBerco, month_start, date_diff('second', min(cs), max(ce)) AS len, count(*) AS n
  FROM islands GROUP BY IDBerco, month_start, island
)
SELECT IDBerco, month_start, CAST(sum(len) AS BIGINT) AS occupied_seconds,
  CAST(sum(n) AS BIGINT) AS n_calls,
  sum(len) / date_diff('second', CAST(month_start AS TIMESTAMP),
                       CAST(month_start AS TIMESTAMP) + INTERVAL 1 MONTH) AS utilisation
FROM lengths GROUP BY IDBerco, month_start"""

# Peak simultaneous calls per terminal and day (depth checked at every clipped start).
MAX_CONCURRENT_VESSELS_SQL = _INTERVALS + """,
d AS (
  SELECT CDTUP, IDAtracacao, s, e, CAST(day AS DATE) AS day, greatest(s, day) AS cs
  FROM iv, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 SECOND),
                                  INTERVAL 1 DAY)) AS t(day)
)
SELECT d.CDTUP, d.day, max(depth) AS peak_vessels FROM (
  SELECT d.CDTUP, d.day, d.cs,
    (SELECT count(*) FROM iv o WHERE o.CDTUP = d.CDTUP AND o.s <= d.cs AND o.e > d.cs) AS depth
  FROM d
) d GROUP BY d.CDTUP, d.day"""

# Calls already waiting at the terminal when each vessel arrives.
WAITING_QUEUE_AT_ARRIVAL_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """
SELECT a.IDAtracacao, a.CDTUP, a.Data_Chegada,
  (SELECT count(*) FROM current_parsed o
   WHERE o.CDTUP = a.CDTUP AND o.IDAtracacao <> a.IDAtracacao
     AND o.Data_Chegada <= a.Data_Chegada AND o.Data_Atracacao > a.Data_Chegada) AS queue_length
FROM current_parsed a WHERE a.Data_Chegada IS NOT NULL"""


# Idle periods shorter than this (six hours) are not reported.
MIN_IDLE_SECONDS = 6 * 3600


def berth_idle_gaps(current: DataFrame, min_seconds: int = MIN_IDLE_SECONDS) -> DataFrame:
    """Idle periods of each berth between consecutive occupied periods, at least
    ``min_seconds`` long.

    Calls are swept per (berth, day) as in :func:`berth_occupancy`. Gaps inside a day are the
    zero-depth stretches between two busy ones. A gap that crosses midnight (possibly several
    empty days) runs from the end of the last busy stretch of one day with calls to the first
    busy instant of the next such day, found with a per-berth window over day summaries, a
    table bounded by the calendar.
    """
    clipped = clip_to_buckets(berth_intervals(current), "day")
    swept = _sweep(clipped, ["IDBerco"])
    inside = (swept.where((F.col("depth") == 0) & F.col("next_ts").isNotNull())
              .select("IDBerco", F.col("ts").alias("gap_start"),
                      F.col("next_ts").alias("gap_end")))
    busy = swept.where(F.col("depth") > 0)
    days = busy.groupBy("IDBerco", "bucket").agg(F.min("ts").alias("first_busy"),
                                                 F.max("next_ts").alias("last_free"))
    by_day = Window.partitionBy("IDBerco").orderBy("bucket")
    across = (days.select("IDBerco", "first_busy",
                          F.lag("last_free").over(by_day).alias("gap_start"))
              .where(F.col("gap_start") < F.col("first_busy"))
              .select("IDBerco", "gap_start", F.col("first_busy").alias("gap_end")))
    gaps = inside.unionByName(across).withColumn(
        "gap_seconds", _seconds(F.col("gap_start"), F.col("gap_end")))
    return gaps.where(F.col("gap_seconds") >= min_seconds)


# Idle periods of at least six hours between the merged occupied periods of each berth.
BERTH_IDLE_GAPS_SQL = _INTERVALS + """,
ordered AS (
  SELECT IDBerco, s, e,
    max(e) OVER (PARTITION BY IDBerco ORDER BY s, e
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM iv
)
SELECT IDBerco, busy_until AS gap_start, s AS gap_end,
  date_diff('second', busy_until, s) AS gap_seconds
FROM ordered WHERE busy_until < s AND date_diff('second', busy_until, s) >= 21600"""
