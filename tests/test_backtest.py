"""Weekly backtest against a plain loop over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from formsight.operators.survey import survey_examples
from formsight.plans.survey_model import backtest_by_week


def test_equals_a_plain_loop_in_any_time_zone(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows, _ = survey_examples(spark.read.parquet(f"{tables}/responses.parquet"), keep=["submitted_at", "received_at"])
    rows = rows.selectExpr("response_id", "features", "label", "unix_micros(submitted_at) AS s", "unix_micros(received_at) AS r").collect()
    day = 86_400_000_000
    expected = {}
    for week in {(r["s"] // day + 3) // 7 for r in rows}:
        start = (week * 7 - 3) * day
        known = sorted((r for r in rows if r["r"] < start), key=lambda r: r["response_id"])
        own = [r for r in rows if start <= r["s"] < start + 7 * day]
        correct = 0
        for r in own if len(known) >= 3 else []:
            near = sorted(known, key=lambda t: sum((a - b) ** 2 for a, b in zip(r["features"], t["features"])))[:3]
            votes = Counter(t["label"] for t in near)
            correct += min(votes, key=lambda x: (-votes[x], x)) == r["label"]
        monday = dt.date(1970, 1, 1) + dt.timedelta(days=week * 7 - 3)
        assert monday.weekday() == 0
        expected[monday] = len(known), len(own), correct if len(known) >= 3 else None
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        found = backtest_by_week(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["week_start"]: (r["n_known"], r["n"], r["correct"]) for r in found} == expected
