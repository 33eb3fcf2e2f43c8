"""Distributed arrival numbering and running maximum against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from ticklake.operators.ordering import latest_before, number_rows, number_runs, running_max_before


def _rows(n, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 6, 2)
    # A hot group holding a third of the rows, and NULL groups.
    return [
        (i, rnd.choice(["hot"] * 3 + ["a", "b", "c", None, "d", "e", "f"]),
         base + dt.timedelta(seconds=rnd.randint(0, 10_000)))
        for i in range(n)
    ]


def test_number_rows_matches_row_number(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "id long, g string, t timestamp")
    got = {r.id: r.position for r in number_rows(df, ["t", "id"], name="position", slices=7).collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == want


def test_number_rows_within_groups(spark):
    rows = _rows(2000, seed=5)
    df = spark.createDataFrame(rows, "id long, g string, t timestamp")
    got = {r.id: r.n for r in number_rows(df, ["t", "id"], partition_by=["g"], name="n", start=0, slices=5).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "t"]).sort_values(["t", "id"])
    pdf["n"] = pdf.groupby(pdf["g"].fillna("<null>")).cumcount()
    assert got == dict(zip(pdf["id"], pdf["n"]))


def test_running_max_before(spark):
    rows = _rows(2500, seed=11)
    df = spark.createDataFrame(rows, "id long, g string, t timestamp")
    got = {r.id: r.m for r in running_max_before(df, ["id"], "t", name="m", slices=6).collect()}
    best = None
    for i, _, t in sorted(rows):
        assert got[i] == best
        best = t if best is None else max(best, t)


def test_running_max_with_old_dates(spark):
    old, new = dt.datetime(1600, 1, 1), dt.datetime(2025, 6, 2)
    df = spark.createDataFrame([(1, old), (2, new), (3, old), (4, None), (5, new)], "id long, t timestamp_ntz")
    df = df.withColumn("t", df["t"].cast("timestamp"))
    found = running_max_before(df, ["id"], "t", name="m", slices=2)
    got = {r.id: r.m for r in found.selectExpr("id", "cast(m as string) AS m").collect()}
    assert got == {1: None, 2: "1600-01-01 00:00:00", 3: "2025-06-02 00:00:00", 4: "2025-06-02 00:00:00", 5: "2025-06-02 00:00:00"}


def test_runs_of_a_hot_group_reach_over_slices(spark):
    import random

    draw = random.Random(5)
    # One key holds most rows, another is null; times repeat.
    rows = [(draw.choice(["hot"] * 8 + ["a", None, "b"]), draw.randrange(400), k) for k in range(1500)]
    df = spark.createDataFrame(rows, "key string, at int, id int")
    apart = lambda before, now: now["at"] - before["at"] > 2
    for slices in (1, 7, 40):
        got = number_runs(df, ["at"], apart, partition_by=["key"], compare=["at"], slices=slices).collect()
        want, run, last = {}, 0, None
        for key, at, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
            run += last is None or last[0] != key or at - last[1] > 2
            last = key, at
            want[(key, at)] = run
        assert len(got) == len(rows) and all(r.run == want[(r.key, r.at)] for r in got)
    assert number_runs(df.limit(0), ["at"], apart, partition_by=["key"], compare=["at"]).count() == 0


def test_latest_before_reaches_over_slices(spark):
    from pyspark.sql import functions as F

    draw = random.Random(8)
    rows = [(k, draw.choice(["hot"] * 6 + ["a", None]), draw.choice(["x"] * 20 + ["y", "z"])) for k in range(1200)]
    df = spark.createDataFrame(rows, "id int, g string, c string")
    for slices in (1, 30):
        found = latest_before(df, ["id"], F.col("id"), category="c", categories=["x", "y", "z"], partition_by=["g"], slices=slices)
        got, last = {r.id: list(r.latest) for r in found.collect()}, {}
        for k, g, c in rows:
            assert got[k] == [last.get((g, x)) for x in "xyz"]
            last[g, c] = k
        assert len(got) == len(rows)
