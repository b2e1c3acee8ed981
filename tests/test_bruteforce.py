"""Jobs without a single SQL statement, checked against plain loops or exact counterparts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from row_comparison import assert_same_rows
from eventide.plans import fares, live, rides


def _distinct(duck, table: str) -> pd.DataFrame:
    return duck.execute(f"SELECT DISTINCT * FROM {table}").df()


def test_dynamic_ride_query_by_predicate_loop(spark, duck, sf001):
    preds = duck.execute(
        "SELECT query_id, as_of, predicate FROM ride_queries WHERE kind = 'predicate' ORDER BY as_of, query_id"
    ).fetchall()
    parts = []
    for i, (qid, as_of, text) in enumerate(preds):
        until = preds[i + 1][1] if i + 1 < len(preds) else None
        cond = text if text else "false"
        upper = f"AND et <= TIMESTAMPTZ '{until.isoformat()}'" if until else ""
        parts.append(f"""
        SELECT {qid} AS query_id, 'snapshot' AS origin, seq, ride_id, taxi_id, is_start, et AS event_time
        FROM (SELECT *, TIMESTAMPTZ '{as_of.isoformat()}' AS watermark FROM (
          SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS et FROM (SELECT DISTINCT * FROM rides))
          WHERE et <= TIMESTAMPTZ '{as_of.isoformat()}'
          QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY et DESC, is_start, seq) = 1)
        WHERE coalesce(({cond}), false)
        UNION ALL
        SELECT {qid}, 'live', seq, ride_id, taxi_id, is_start, et FROM (
          SELECT *, max(et) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 SECOND AS watermark
          FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS et FROM (SELECT DISTINCT * FROM rides)))
        WHERE et > TIMESTAMPTZ '{as_of.isoformat()}' {upper} AND coalesce(({cond}), false)""")
    expected = duck.execute(" UNION ALL ".join(parts)).df()
    assert_same_rows(live.run_dynamic_ride_query(spark, sf001), expected)


def _km(qlon, qlat, lon, lat):
    dlat = float(np.float32(qlat) - np.float32(lat))
    dlon = float(np.float32(qlon) - np.float32(lon)) * math.cos(float(lat))
    return float(np.float32(110.25 * math.sqrt(dlat * dlat + dlon * dlon)))


def test_nearest_taxi_expiring_by_replay_loop(spark, duck, sf001):
    ride_rows = _distinct(duck, "rides").sort_values("seq")
    queries = duck.execute("SELECT * FROM location_queries").df()
    events = [("q", r.seq, r) for r in queries.itertuples()] + [("r", r.seq, r) for r in ride_rows.itertuples()]
    events.sort(key=lambda e: e[1])
    registered: dict[int, tuple] = {}
    best: dict[int, tuple] = {}
    max_ride_time = None
    out = []
    for kind, _, r in events:
        if kind == "q":
            for qid, (t, *_rest) in list(registered.items()):
                if r.event_time - t > pd.Timedelta(minutes=15):
                    del registered[qid]
            if r.longitude != 0:
                registered[r.query_id] = (r.event_time, r.longitude, r.latitude)
            continue
        et = r.start_time if r.is_start else r.end_time
        wm = None if max_ride_time is None else max_ride_time - pd.Timedelta(seconds=60)
        if not r.is_start:
            for qid, (_, qlon, qlat) in registered.items():
                if qid in best and wm is not None and best[qid][1] <= wm:
                    del best[qid]
                km = _km(qlon, qlat, r.end_lon, r.end_lat)
                if qid not in best or km < best[qid][0]:
                    best[qid] = (km, r.end_time + pd.Timedelta(hours=8))
                    out.append((qid, r.seq, r.taxi_id, r.ride_id, km))
        max_ride_time = et if max_ride_time is None else max(max_ride_time, et)
    expected = pd.DataFrame(out, columns=["query_id", "end_seq", "taxi_id", "ride_id", "km"])
    assert_same_rows(live.run_nearest_taxi_expiring(spark, sf001), expected, float_cols_atol=1e-4)


def test_approx_distinct_taxis_within_five_percent(spark, duck, sf001):
    got = rides.run_approx_distinct_taxis_hourly(spark, sf001).toPandas()
    exact = duck.execute(rides.APPROX_DISTINCT_TAXIS_HOURLY_SQL).df()
    got["window_start"] = pd.to_datetime(got["window_start"]).astype("datetime64[us]")
    exact["window_start"] = exact["window_start"].dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    merged = got.merge(exact, on="window_start", suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["rides"] == merged["rides_exact"]).all()
    assert ((merged["taxis"] - merged["taxis_exact"]).abs() <= 0.05 * merged["taxis_exact"]).all()


def _rank_ok(values: np.ndarray, picked: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, picked, side="left") + 1
    hi = np.searchsorted(values, picked, side="right")
    return bool(np.isclose(values, picked).any()) and (lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1)


def test_approx_duration_quantiles_rank_error(spark, duck, sf001):
    got = rides.run_approx_duration_quantiles_per_cell(spark, sf001).toPandas()
    raw = duck.execute("SELECT start_cell, millis FROM (" + rides.RIDE_DURATIONS_SQL + ")").df()
    raw["minutes"] = raw["millis"].astype("float64") / 60000.0
    groups = {k: g["minutes"].to_numpy() for k, g in raw.groupby("start_cell")}
    assert set(groups) == set(got["start_cell"])
    for row in got.itertuples():
        vals = groups[row.start_cell]
        assert row.n == len(vals)
        assert _rank_ok(vals, row.p50, 0.5) and _rank_ok(vals, row.p90, 0.9)


def test_approx_fare_quartiles_rank_error(spark, duck, sf001):
    got = fares.run_approx_fare_quantiles_hourly(spark, sf001).toPandas()
    raw = duck.execute(
        "SELECT hour(start_time) AS h, CAST(total_fare AS DOUBLE) AS v FROM (SELECT DISTINCT * FROM fares)"
    ).df()
    groups = {k: g["v"].to_numpy() for k, g in raw.groupby("h")}
    for row in got.itertuples():
        vals = groups[row.hour_of_day]
        assert row.n == len(vals)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(vals, float(v), q)


def test_nearest_taxi_beyond_the_broadcast_bound(spark, duck, sf001):
    spark.conf.set("eventide.broadcast.max_rows", "1")
    try:
        got = live.run_nearest_taxi(spark, sf001)
        assert_same_rows(got, duck.execute(live.NEAREST_TAXI_SQL).df())
    finally:
        spark.conf.unset("eventide.broadcast.max_rows")
