"""Models checked on held-out data against their baselines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quayside.jobs.common import parsed_current_berthings
from quayside.operators import models


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_wait_model_beats_terminal_median(spark, data_root, scale):
    current = parsed_current_berthings(spark, f"{data_root}/{scale}").cache()
    examples = models.wait_examples(current).where("arrival_year = 2023").select(
        "IDAtracacao", "wait")

    def mae(pred):
        return pred.join(examples, "IDAtracacao").agg(
            F.avg(F.abs(F.col("predicted_wait") - F.col("wait")))).collect()[0][0]

    predicted = models.predict_wait_time(current)
    assert predicted.count() == examples.count()
    assert predicted.where("predicted_wait < 0").count() == 0
    assert mae(predicted) <= mae(models.terminal_median_baseline(current))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_same_month_last_year(spark, data_root, scale):
    current = parsed_current_berthings(spark, f"{data_root}/{scale}").cache()
    forecast = models.forecast_monthly_berthings(current).cache()
    naive = models.same_month_last_year(current).withColumnRenamed("forecast", "naive")
    joined = forecast.join(naive, ["CDTUP", "month_start"], "left")
    errors = joined.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
                        F.sum(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("actual")))
                        .alias("naive")).collect()[0]
    assert forecast.count() == 12 * forecast.select("CDTUP").distinct().count()
    assert errors["model"] <= errors["naive"]


def test_anomalies_are_flagged_in_their_group(spark):
    # Made-up calls: twenty similar operations at one terminal and one far longer.
    rows = [(i, "T1", "Cabotagem", 3600 + 60 * (i % 5)) for i in range(20)]
    rows.append((99, "T1", "Cabotagem", 200000))
    df = spark.createDataFrame(rows, "IDAtracacao bigint, CDTUP string, "
                                     "Tipo_de_Navegacao_da_Atracacao string, TOperacao_s bigint")
    flagged = models.duration_anomaly_detection(df, stages=["TOperacao"]).collect()
    assert [r.IDAtracacao for r in flagged] == [99]


def test_every_duration_is_judged(spark):
    # Made-up calls: a large group, a small one, one of equal durations and one without a type.
    rows = [(i, "T1", "Cabotagem", 3600 + 60 * (i % 5)) for i in range(20)]
    rows += [(30 + i, "T2", "Longo Curso", 7200 + i) for i in range(3)]
    rows += [(40 + i, "T3", "Interior", 1800) for i in range(12)]
    rows += [(60, "T1", None, 500000), (61, "T1", None, None), (62, None, None, 3600)]
    df = spark.createDataFrame(rows, "IDAtracacao bigint, CDTUP string, "
                                     "Tipo_de_Navegacao_da_Atracacao string, TOperacao_s bigint")
    scores = {r.IDAtracacao: r.robust_z
              for r in models.score_durations(df, stages=["TOperacao"]).collect()}
    assert set(scores) == {r[0] for r in rows if r[3] is not None}
    assert all(z is not None for z in scores.values())
    assert scores[60] > models.ANOMALY_THRESHOLD


def test_forecast_matches_sql(spark, sf01):
    from comparing import assert_same_rows, duck

    from quayside.jobs import models as jobs
    assert_same_rows(jobs.forecast_monthly_berthings(spark, sf01).collect(),
                     duck(sf01).sql(jobs.FORECAST_MONTHLY_BERTHINGS_SQL).fetchall())
