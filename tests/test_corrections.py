"""Repaired fields, figures at a month's close and delay alerts on small made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators.delays import shipping_delay_alerts
from orderlake.operators.restatement import line_versions, month_close_restatement
from tests.fixtures import GOLDEN_LINES, RAW_COLUMNS, line_spec, raw_lines


def _line(**new):
    return tuple(new.get(c, v) for c, v in zip(RAW_COLUMNS, GOLDEN_LINES[0]))


def test_figures_at_close_never_change(spark):
    files = [("a.csv", "2020-02-05 00:00:00"), ("b.csv", "2020-02-11 00:00:00"), ("c.csv", "2020-02-11 00:00:01"), ("d.csv", "2020-05-01 00:00:00")]
    landing = spark.createDataFrame(files, "file_name string, arrived_at string").withColumn("arrived_at", F.to_timestamp("arrived_at"))
    day = {"order_date": "1/15/2020"}
    sent = {
        "a.csv": [_line(row_id="1", sales="10", **day), _line(row_id="2", sales="20", **day), _line(row_id=None, **day)],
        "b.csv": [_line(row_id="2", sales="25.5", **day)],  # in time: the month closes on February 11 at midnight
        "c.csv": [_line(row_id="1", quantity="0", **day), _line(row_id="3", sales="7", **day)],
        "d.csv": [_line(row_id="2", sales="25.5", order_date="2/1/2020")],
    }
    expected = {
        2: [("2020-01-01", 2, 35.5, 2, 35.5, 0.0)],
        3: [("2020-01-01", 2, 35.5, 2, 32.5, -3.0)],
        4: [("2020-01-01", 2, 35.5, 1, 7.0, -28.5), ("2020-02-01", 0, 0.0, 1, 25.5, 25.5)],
    }
    for count, want in expected.items():
        lines = [raw_lines(spark, rows, name) for name, rows in list(sent.items())[:count]]
        for more in lines[1:]:
            lines[0] = lines[0].unionByName(more)
        got = month_close_restatement(line_versions(lines[0], landing, line_spec(spark))).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == want


def test_delay_alerts(spark):
    """Weeks without lines count for nothing, a rise of exactly the limit does, and the window is eight calendar weeks."""
    monday = dt.date(2021, 1, 4)
    weeks = {0: [2, 3], 2: [3, 4], 8: [4, 4, 3, 5], 20: [9], 21: [10, 9]}
    rows = [
        (region, None, monday + dt.timedelta(weeks=w, days=6), monday + dt.timedelta(weeks=w, days=6 + d))
        for region in ("East", None) for w, days in weeks.items() for d in days
    ]
    lines = spark.createDataFrame(rows, "region string, shipping_mode string, order_date date, ship_date date")
    got = lambda rise: sorted(((r.week_start - monday).days // 7, r.lines, r.average_delivery_days, r.baseline_days)
                              for r in shipping_delay_alerts(lines, min_rise=rise).where("region IS NULL").collect())
    assert got(1) == [(2, 2, 3.5, 2.5), (8, 4, 4.0, 3.0)]
    assert got(0.5) == [(2, 2, 3.5, 2.5), (8, 4, 4.0, 3.0), (21, 2, 9.5, 9.0)] and got(1.1) == []
    assert shipping_delay_alerts(lines).count() == 4
