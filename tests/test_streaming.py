"""Streaming intake on small made-up drops: any batching, restarts, first arrival wins."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.operators.deliveries import RECORD_FIELDS
from orderlake.streaming import intake
from orderlake.streaming.customer_spend import run_customer_spend
from tests.fixtures import GOLDEN_LINES, line_spec

UTC = dt.timezone.utc


def _drop(folder: str, name: str, arrived: dt.datetime, rows) -> None:
    """One made-up delivery: records stamped with the file's arrival, mtime = arrival."""
    columns = {"source_file": [name] * len(rows)}
    for i, c in enumerate(RECORD_FIELDS):
        columns[c] = [r[i] for r in rows]
    columns["arrived_at"] = [arrived] * len(rows)
    schema = pa.schema([("source_file", pa.string()), *[(c, pa.string()) for c in RECORD_FIELDS],
                        ("arrived_at", pa.timestamp("us", tz="UTC"))])
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(columns, schema=schema), path)
    os.utime(path, (arrived.timestamp(), arrived.timestamp()))


def _drops(folder: str) -> list[tuple]:
    day = dt.datetime(2024, 3, 1, 9, tzinfo=UTC)
    lines = [tuple(r) for r in GOLDEN_LINES]
    return [
        (folder, "f1.csv", day, lines[:4] + [lines[0]]),  # a record repeated inside one file
        (folder, "f2.csv", day + dt.timedelta(hours=5), lines[4:]),
        (folder, "f3.csv", day + dt.timedelta(days=2), [lines[1], lines[5]]),  # a redelivery of two records
    ]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_arrival_kpis_same_for_any_batching_and_restart(spark, scratch_dir):
    results = []
    for per_batch, restart in ((None, False), (1, True)):
        src = os.path.join(scratch_dir, f"src-{per_batch}")
        os.makedirs(src)
        run = intake.StreamRun(os.path.join(scratch_dir, f"run-{per_batch}"))
        drops = _drops(src)
        for d in drops[:2]:
            _drop(*d)
        if restart:
            intake.run_arrival_kpis(spark, src, run, per_batch)
        _drop(*drops[2])
        results.append(_rows(intake.run_arrival_kpis(spark, src, run, per_batch)))
    assert results[0] == results[1]
    by_day = {r[0].isoformat(): r[1:] for r in results[0]}
    # Day 1: 9 records, 7 with a positive readable quantity; kept sales 100+50+300+200+100+0
    # (row 8 keeps its quantity but its sales text is unreadable).
    assert by_day["2024-03-01"] == (9, 7, 750.0)
    assert by_day["2024-03-03"] == (2, 1, 50.0)


def test_dedup_keeps_first_arrival_across_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    run = intake.StreamRun(os.path.join(scratch_dir, "run"))
    drops = _drops(src)
    for d in drops[:2]:
        _drop(*d)
    intake.run_line_dedup(spark, src, run)
    _drop(*drops[2])
    out = intake.run_line_dedup(spark, src, run)
    assert out.count() == 8
    assert out.where("row_id = '2'").first().source_file == "f1.csv"
    assert out.where("row_id = '6'").first().source_file == "f2.csv"


def test_quarantine_split_is_whole(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    for d in _drops(src):
        _drop(*d)
    quarantine, accepted = intake.run_quarantine(spark, src, intake.StreamRun(os.path.join(scratch_dir, "run")),
                                                 line_spec(spark))
    assert quarantine.count() + accepted.count() == 11
    reasons = {r.row_id: r.reasons for r in quarantine.collect()}
    assert reasons["6"] == ["quantity"] and reasons["7"] == ["quantity"] and reasons["8"] == ["sales"]


def test_dedup_same_for_any_batching(spark, scratch_dir):
    results = []
    for per_batch in (None, 1, 2):
        src = os.path.join(scratch_dir, f"src-{per_batch}")
        os.makedirs(src)
        for d in _drops(src):
            _drop(*d)
        out = intake.run_line_dedup(spark, src, intake.StreamRun(os.path.join(scratch_dir, f"run-{per_batch}")), per_batch)
        results.append(_rows(out.select("source_file", "row_id", "sales")))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == 8


def test_dedup_with_equal_and_late_arrivals(spark, scratch_dir):
    """Files of one arrival time in separate runs, and one stamped earlier that comes last, lose nothing."""
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    run = intake.StreamRun(os.path.join(scratch_dir, "run"))
    noon = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    lines = [tuple(r) for r in GOLDEN_LINES]
    for name, arrived, rows in (("a.csv", noon, lines[:3]), ("b.csv", noon, lines[2:6]), ("c.csv", noon - dt.timedelta(days=9), lines[5:])):
        _drop(src, name, arrived, rows)
        out = intake.run_line_dedup(spark, src, run, 1)
    assert sorted(r.row_id for r in out.collect()) == sorted(r[0] for r in lines)


def test_customer_spend_follows_restatements(spark, scratch_dir):
    """Restated lines leave their old customer, year or the totals altogether, for any batching and restart."""
    spec, results = line_spec(spark), []
    day = dt.datetime(2024, 3, 1, 9, tzinfo=UTC)
    change = lambda row, **new: tuple(new.get(c, v) for c, v in zip(RECORD_FIELDS, row))
    lines = [tuple(r) for r in GOLDEN_LINES]
    drops = [
        ("f1.csv", day, [*lines, lines[0]]),
        # Line 1 moves to another customer, 2 to another year, 3 no longer passes, 4 is sent again.
        ("f2.csv", day + dt.timedelta(days=1), [change(lines[0], customer_id="C-5"), change(lines[1], order_date="5/1/2021"), change(lines[2], quantity="0"), lines[3]]),
        ("f3.csv", day - dt.timedelta(days=9), [change(lines[0], sales="7", customer_id=None), change(lines[7], row_id="10", customer_id=None)]),
    ]
    for per_batch, restart in ((None, False), (1, False), (2, True)):
        src = os.path.join(scratch_dir, f"src-{per_batch}")
        os.makedirs(src)
        run = intake.StreamRun(os.path.join(scratch_dir, f"run-{per_batch}"))
        for drop in drops:
            _drop(src, *drop)
            if restart:
                run_customer_spend(spark, src, run, spec, per_batch)
        results.append(_rows(run_customer_spend(spark, src, run, spec, per_batch)))
    date = dt.date
    assert results[0] == results[1] == results[2] == sorted([
        ("C-5", 2019, 100.0, 1, date(2019, 12, 30)), ("C-1", 2021, 50.0, 1, date(2021, 5, 1)), ("C-2", 2020, 200.0, 1, date(2020, 6, 1)),
        ("C-3", 2020, 0.0, 2, date(2020, 7, 1)), (None, 2020, None, 1, date(2020, 7, 1)),
    ], key=repr)


def test_customer_spend_keeps_its_lines_in_files(spark, scratch_dir):
    """The lines seen so far lie in files, not in a state store that has to hold every row id in memory."""
    src, run = os.path.join(scratch_dir, "src"), intake.StreamRun(os.path.join(scratch_dir, "run"))
    os.makedirs(src)
    _drop(src, "f1.csv", dt.datetime(2024, 3, 1, 9, tzinfo=UTC), [tuple(r) for r in GOLDEN_LINES])
    assert run_customer_spend(spark, src, run, line_spec(spark)).count() > 0
    assert not os.path.exists(os.path.join(run.checkpoint("customer_spend"), "state"))
