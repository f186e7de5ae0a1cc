"""Predictive analytics on port calls: waiting time, monthly calls and unusual durations.

Each model is a set of grouped statistics learned with Spark aggregations (approximate
medians through mergeable sketches), then applied with joins, so training and scoring scale
with the data and no rows are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.timestamps import in_calendar_years
from quayside.operators.intervals import waiting_queue_at_arrival
from quayside.operators.medians import level_medians, median, with_level_medians

# --- waiting time ------------------------------------------------------------------------

# Candidate settings, chosen on held-out training years: queue buckets for each doubling of the
# queue, and the pseudo-calls that pull a terminal's median for a bucket to the bucket's overall one.
QUEUE_STEPS = (1, 2, 3)
SHRINK_WEIGHTS = (10, 30, 100)

# What makes waits alike: the terminal, nothing, and for each kind of bucket the queue with and
# without the terminal.
WAIT_LEVELS = [["CDTUP"], [], *[["CDTUP", f"queue_{s}"] for s in QUEUE_STEPS],
               *[[f"queue_{s}"] for s in QUEUE_STEPS]]

# A vessel that has not berthed this long after its arrival no longer counts as waiting.
LONGEST_QUEUE_DAYS = 30


def wait_examples(current: DataFrame) -> DataFrame:
    """Calls with a known wait and the features known at arrival: terminal and queue length.

    The queue holds the vessels that arrived at the terminal in the last ``LONGEST_QUEUE_DAYS`` days
    and had not berthed by then, whether they berthed later or not. ``queue_1`` to ``queue_3`` are
    its buckets: they widen with the queue and have no upper end, so longer queues at busier
    terminals stay told apart.
    """
    given_up = F.col("Data_Chegada") + F.expr(f"INTERVAL {LONGEST_QUEUE_DAYS} DAYS")
    queue = waiting_queue_at_arrival(
        current.withColumn("Data_Atracacao", F.least("Data_Atracacao", given_up)))
    buckets = [F.floor(F.log2(F.col("queue_length") + 1) * s + 1e-9).cast("int").alias(f"queue_{s}")
               for s in QUEUE_STEPS]
    return (current.where(F.col("TEsperaAtracacao_s").isNotNull()
                          & F.col("Data_Chegada").isNotNull())
            .join(queue.select("IDAtracacao", "queue_length"), "IDAtracacao")
            .select("IDAtracacao", "CDTUP", F.year("Data_Chegada").alias("arrival_year"), *buckets,
                    F.col("TEsperaAtracacao_s").cast("double").alias("wait")))


def wait_estimates(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``test`` with the medians of ``train``, and one estimate of the wait per setting.

    The first is the terminal's median. The others take the terminal's median for the queue bucket,
    shrunk towards the bucket's overall median. Unseen cases fall back to wider groups.
    """
    learned = level_medians(train, WAIT_LEVELS, [{"usual": F.col("wait")}] * len(WAIT_LEVELS))
    told = with_level_medians(test, learned, WAIT_LEVELS, "m")
    overall = F.coalesce("m1.usual", F.lit(0.0))
    estimates = [F.coalesce("m0.usual", overall)]
    for i in range(len(QUEUE_STEPS)):
        narrow, wide = f"m{2 + i}", f"m{2 + len(QUEUE_STEPS) + i}"
        fallback = F.coalesce(f"{wide}.usual", overall)
        n = F.coalesce(f"{narrow}.n", F.lit(0))
        for weight in SHRINK_WEIGHTS:
            estimates.append((n * F.coalesce(f"{narrow}.usual", F.lit(0.0)) + weight * fallback)
                             / (n + weight))
    return told, [F.greatest(e, F.lit(0.0)) for e in estimates]


def choose_wait_setting(fit: DataFrame, check: DataFrame) -> int:
    """The position of the estimate with the lowest mean error on ``check`` when learned from
    ``fit``: the first of equals, and the terminal's median where there is nothing to check."""
    told, estimates = wait_estimates(fit, check)
    errors = told.agg(*[F.avg(F.abs(e - F.col("wait"))) for e in estimates]).first()
    return 0 if errors[0] is None else errors.index(min(errors))


def predict_wait_time(current: DataFrame, train_years=(2021, 2022),
                      test_years=(2023,)) -> DataFrame:
    """Learn waits from calls arriving in ``train_years``; predict those arriving in
    ``test_years``. Returns ``IDAtracacao``, ``predicted_wait`` (seconds, not negative).

    The setting is chosen by fitting on the earlier training years and checking on the last one; the
    chosen model is then refitted on all training years.
    """
    years = sorted(train_years)
    examples = wait_examples(current).checkpoint()

    def arrived(among) -> DataFrame:
        return examples.where(F.col("arrival_year").isin(list(among)))

    chosen = choose_wait_setting(arrived(years[:-1]), arrived(years[-1:]))
    told, estimates = wait_estimates(arrived(years), arrived(test_years))
    return told.select("IDAtracacao", estimates[chosen].alias("predicted_wait"))


def terminal_median_baseline(current: DataFrame, train_years=(2021, 2022),
                             test_years=(2023,)) -> DataFrame:
    """Baseline: the terminal's median training wait (the overall median when unseen)."""
    examples = wait_examples(current)
    train = examples.where(F.col("arrival_year").isin(list(train_years)))
    test = examples.where(F.col("arrival_year").isin(list(test_years)))
    per_terminal = train.groupBy("CDTUP").agg(median("wait").alias("m_t"))
    overall = train.agg(median("wait")).scalar()
    return (test.join(per_terminal, "CDTUP", "left")
            .select("IDAtracacao", F.coalesce(F.col("m_t"), overall).alias("predicted_wait")))


# --- monthly calls -----------------------------------------------------------------------

def monthly_calls(current: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Calls per terminal and month of berthing, 0-filled over the span for every terminal
    with a call in it."""
    span = range(first_year, last_year + 1)
    counts = (current.where(in_calendar_years("Data_Atracacao", span))
              .groupBy("CDTUP", F.trunc(F.to_date("Data_Atracacao"), "month").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    months = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                        F.make_date(F.lit(last_year), F.lit(12), F.lit(1)),
                        F.expr("INTERVAL 1 MONTH"))
    grid = counts.select("CDTUP").distinct().withColumn("month_start", F.explode(months))
    return (grid.join(counts, ["CDTUP", "month_start"], "left")
            .select("CDTUP", "month_start", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def forecast_monthly_berthings(current: DataFrame, history=(2021, 2022),
                               target_year: int = 2023) -> DataFrame:
    """Forecast each month of ``target_year`` per terminal by its mean monthly calls over the
    history (a level forecast, steadier than repeating last year's same month).
    Returns ``CDTUP``, ``month_start``, ``forecast`` and ``actual``."""
    first, last = min(history), max(history)
    past = monthly_calls(current, first, last)
    level = past.groupBy("CDTUP").agg(F.avg("n").alias("forecast"))
    target_months = F.sequence(F.make_date(F.lit(target_year), F.lit(1), F.lit(1)),
                               F.make_date(F.lit(target_year), F.lit(12), F.lit(1)),
                               F.expr("INTERVAL 1 MONTH"))
    actual = (current.where(in_calendar_years("Data_Atracacao", [target_year]))
              .groupBy("CDTUP",
                       F.trunc(F.to_date("Data_Atracacao"), "month").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("actual")))
    grid = level.withColumn("month_start", F.explode(target_months))
    return (grid.join(actual, ["CDTUP", "month_start"], "left")
            .select("CDTUP", "month_start", F.greatest("forecast", F.lit(0.0)).alias("forecast"),
                    F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")))


def same_month_last_year(current: DataFrame, history=(2021, 2022),
                         target_year: int = 2023) -> DataFrame:
    """Baseline forecast: the same terminal's count in the same month one year earlier."""
    past = monthly_calls(current, min(history), max(history)).where(
        F.year("month_start") == target_year - 1)
    return past.select("CDTUP", F.add_months("month_start", 12).alias("month_start"),
                       F.col("n").cast("double").alias("forecast"))


# --- unusual durations -------------------------------------------------------------------

ANOMALY_STAGES = ["TEsperaAtracacao", "TOperacao", "TAtracado", "TEstadia"]
ANOMALY_THRESHOLD = 3.5   # robust z-score beyond which a duration is flagged
STEADY_GROUP_SIZE = 10    # smaller groups are judged by the next wider one
LEAST_SPREAD = 0.05       # spread of log seconds assumed where all durations are alike

# What a stage's duration can be compared with, from the narrowest group to all calls.
ANOMALY_LEVELS = [["CDTUP", "navegacao", "stage"], ["navegacao", "stage"], ["stage"]]


def score_durations(current: DataFrame, stages=ANOMALY_STAGES,
                    steady_group: int = STEADY_GROUP_SIZE) -> DataFrame:
    """How far every stage duration of every call is from what is usual.

    The median and the median absolute deviation of log(1 + seconds) are learned with approximate
    medians for each terminal and navigation type, for each navigation type, and overall; a call
    without a navigation type belongs to a group of its own. A duration is compared with the
    narrowest of its groups that has ``steady_group`` durations and some spread, else with all.
    ``robust_z`` is 0.6745 * |x - median| / deviation. Returns one row per call and known stage
    duration.
    """
    cells = F.array(*[F.struct(F.lit(s).alias("stage"),
                               F.col(f"{s}_s").cast("double").alias("seconds"))
                      for s in stages])
    rows = (current.select("IDAtracacao", "CDTUP",
                           F.col("Tipo_de_Navegacao_da_Atracacao").alias("navegacao"),
                           F.explode(cells).alias("c"))
            .select("IDAtracacao", "CDTUP", "navegacao", "c.stage", "c.seconds")
            .where(F.col("seconds").isNotNull())
            .withColumn("x", F.log1p("seconds")))
    levels = range(len(ANOMALY_LEVELS))
    centres = level_medians(rows, ANOMALY_LEVELS,
                            [{"m": F.col("x"), "s": F.col("seconds")} for _ in levels])
    rows = with_level_medians(rows, centres, ANOMALY_LEVELS, "centre")
    spreads = level_medians(rows, ANOMALY_LEVELS,
                            [{"mad": F.abs(F.col("x") - F.col(f"centre{i}.m"))} for i in levels])
    rows = with_level_medians(rows, spreads, ANOMALY_LEVELS, "spread")
    usual = []
    for i in levels:
        widest = i == levels[-1]
        mad = F.col(f"spread{i}.mad")
        told = F.struct(F.col(f"centre{i}.m").alias("m"), F.col(f"centre{i}.s").alias("s"),
                        F.greatest(mad, F.lit(LEAST_SPREAD if widest else 0.0)).alias("mad"))
        usual.append(told if widest else F.when((F.col(f"centre{i}.n") >= steady_group) & (mad > 0), told))
    return (rows.withColumn("usual", F.coalesce(*usual))
            .select("IDAtracacao", "CDTUP", "navegacao", "stage",
                    F.col("seconds").cast("bigint").alias("seconds"),
                    F.col("usual.s").cast("bigint").alias("median_seconds"),
                    (0.6745 * F.abs(F.col("x") - F.col("usual.m")) / F.col("usual.mad"))
                    .alias("robust_z")))


def duration_anomaly_detection(current: DataFrame, stages=ANOMALY_STAGES,
                               threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """The stage durations whose ``robust_z`` (see :func:`score_durations`) is over
    ``threshold``, one row per call and stage."""
    return score_durations(current, stages).where(F.col("robust_z") > threshold)
