"""The resolution-days model on held-out complaints, and the volume forecast
against a least-squares fit in numpy."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstat.operators import modeling, versions
from civicstat.plans import complaints as P
from civicstat.sources.clean import clean_records
from civicstat.sources.tables import complaint_lines
from tests.brute_clean import clean
from tests.conftest import data_dir


def test_model_beats_or_matches_the_mean_on_held_out_rows(spark):
    latest = versions.latest_complaint_versions(clean_records(complaint_lines(spark, data_dir("sf0.01"))))
    rows = modeling.resolution_training_rows(latest).withColumn("_fold", F.abs(F.hash("complaint_id")) % 5)
    train, test = rows.where(F.col("_fold") != 0), rows.where(F.col("_fold") == 0)
    model = modeling.fit_resolution_days_model(train)
    scored = model.transform(test)
    mean = train.agg(F.avg("days")).first()[0]
    median = train.approxQuantile("days", [0.5], 0.0)[0]
    err = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("days"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("days"))).alias("mean"),
        F.avg(F.abs(F.lit(median) - F.col("days"))).alias("median"),
    ).first()
    assert test.count() > 0
    # Held-out absolute error: better than always predicting the mean, and
    # no worse than always predicting the median.
    assert err.model < err.mean
    assert err.model <= err.median * 1.02


def test_scores_every_open_latest_version(spark):
    d = data_dir("sf0.001")
    scored = P.resolution_days_model(spark, d)
    latest = P.latest_complaint_versions(spark, d)
    assert scored.count() == latest.where(F.col("resolution") == "").count()
    assert scored.where(F.col("predicted_days").isNull() | F.isnan("predicted_days")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forecast_matches_numpy_fit(spark, scale):
    counts = defaultdict(lambda: defaultdict(int))
    for r in clean(os.path.join(data_dir(scale), "complaint_lines.parquet")):
        if r["complaint_date"]:
            counts[r["complaint_type"]][int(r["complaint_date"][6:10])] += 1
    got = {r.complaint_type: r for r in P.complaint_volume_forecast(spark, data_dir(scale)).collect()}
    assert set(got) == set(counts)
    last = max(max(by_year) for by_year in counts.values())
    for t, by_year in counts.items():
        years = np.arange(min(by_year), last + 1)
        n = np.array([by_year.get(int(y), 0) for y in years], dtype=float)
        if len(years) >= 2:
            slope, intercept = np.polyfit(years, n, 1)
            want = max(0.0, intercept + slope * (years[-1] + 1))
        else:
            want = n[-1]
        assert got[t].forecast_year == last + 1
        assert got[t].forecast_count == pytest.approx(want, abs=1e-6)


def test_open_complaints_are_not_trained_on(spark):
    latest = P.latest_complaint_versions(spark, data_dir("sf0.001"))
    assert modeling.resolution_training_rows(latest).where(F.col("resolution") == "").count() == 0
