"""Queries against the live state of the fleet: ongoing rides per request,
replaceable SQL predicates over rides, nearest-taxi answers and shape-rule pairs.

Requests and predicates see the fleet as of a time: every ride row belongs to one interval
between those times, so rides are never paired with each of them. Location queries
meet only the rides that arrive while they are registered.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import sql_text as q
from eventide.functions import geo
from eventide.functions.times import millis_between, ride_event_time, whole_minutes
from eventide.operators.basics import arrival_watermark, distinct_deliveries, latest_per_key
from eventide.operators.broadcast import broadcast_limit, control_join, fits_broadcast
from eventide.operators.nearest import nearest_later
from eventide.operators.scan import Running, range_block, running
from eventide.plans.rides import newest_first_priority
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table


def snapshot_as_of(rides: DataFrame, times: DataFrame) -> DataFrame:
    """Per ``_qid`` of ``times`` (columns ``_qid``, ``_as_of``), each taxi's newest row at or before ``_as_of``.

    Newest means latest event time, an END beating a START at equal times, then
    the first to arrive. ``rides`` must carry ``event_time`` and be deduplicated.

    The distinct times are numbered, and each row gets the number of the first time that sees
    it. Only a taxi's newest row per number is kept; it answers all times up to the taxi's next
    one. Every task holds the sorted times; of very many, each part is answered on its own.
    """
    parts = -(-times.count() // broadcast_limit(times)) or 1
    part = F.pmod(F.xxhash64("_as_of"), F.lit(parts))
    return functools.reduce(DataFrame.unionByName, (_snapshot_part(rides, times.where(part == n)) for n in range(parts)))


def _snapshot_part(rides: DataFrame, times: DataFrame) -> DataFrame:
    marks = np.array(sorted(r[0] for r in times.where("_as_of is not null").select(F.unix_micros("_as_of")).distinct().collect()), np.int64)
    number = F.pandas_udf(lambda micros: pd.Series(np.searchsorted(marks, micros.to_numpy())), "long")
    seen = rides.where("event_time is not null").withColumn("_first", number(F.unix_micros("event_time"))).where(F.col("_first") < len(marks))
    newest = latest_per_key(seen, ["taxi_id", "_first"], newest_first_priority())
    until = F.lead("_first").over(Window.partitionBy("taxi_id").orderBy("_first"))
    answers = newest.withColumn("_until", F.coalesce(until, F.lit(len(marks))))
    answers = answers.withColumn("_at", F.explode(F.sequence("_first", F.col("_until") - 1)))
    asked = times.where("_as_of is not null").withColumn("_mark", number(F.unix_micros("_as_of")))
    return control_join(answers, asked, F.col("_at") == F.col("_mark")).drop("_first", "_until", "_at", "_mark")


def ongoing_rides(rides: DataFrame, ride_queries: DataFrame) -> DataFrame:
    """For each request (as_of T, min_minutes n): taxis whose newest event at T is a START
    at least n whole minutes old."""
    dist = distinct_deliveries(rides).withColumn("event_time", ride_event_time())
    requests = ride_queries.filter(F.col("kind") == "request").select(
        F.col("query_id").alias("_qid"), F.col("as_of").alias("_as_of"), F.col("min_minutes").alias("_min")
    )
    snap = snapshot_as_of(dist, requests)
    age = whole_minutes(millis_between(F.col("start_time"), F.col("_as_of")))
    return snap.filter(F.col("is_start") & (age >= F.col("_min"))).select(
        F.col("_qid").alias("request_id"), "taxi_id", "ride_id", "driver_id", "start_time", "seq"
    )


def predicate_schedule(ride_queries: DataFrame) -> list[tuple[int, object, object, str]]:
    """The predicates in force order: (query_id, as_of, next as_of or None, predicate text).

    Predicates are Spark SQL text and must be compiled into the plan, so the driver reads them all.
    """
    preds = ride_queries.filter((F.col("kind") == "predicate") & F.col("as_of").isNotNull()).select("query_id", "as_of", "predicate")
    rows = sorted(preds.collect(), key=lambda r: (r["as_of"], r["query_id"]))
    out = []
    for i, r in enumerate(rows):
        nxt = rows[i + 1]["as_of"] if i + 1 < len(rows) else None
        out.append((r["query_id"], r["as_of"], nxt, r["predicate"]))
    return out


def predicate_case(schedule) -> F.Column:
    """One boolean expression choosing each row's predicate by ``_qid``.

    A null result counts as false, and a predicate with no text matches nothing.
    """
    parts = " ".join(f"WHEN _qid = {int(q)} THEN ({text if text and text.strip() else 'false'})" for q, _, _, text in schedule)
    return F.coalesce(F.expr(f"CASE {parts} ELSE false END"), F.lit(False))


def predicate_in_force(schedule) -> F.Column:
    """The ``query_id`` of the predicate that rules at a row's ``event_time``; null before the first one."""
    qid = F.lit(None).cast("long")
    for q, a, b, _ in schedule:
        within = F.col("event_time") > F.lit(a)
        if b is not None:
            within = within & (F.col("event_time") <= F.lit(b))
        qid = F.when(within, F.lit(int(q))).otherwise(qid)
    return qid


RESULT_COLUMNS = ["query_id", "origin", "seq", "ride_id", "taxi_id", "is_start", "event_time"]
RESULT_SCHEMA = (
    "query_id BIGINT, origin STRING, seq BIGINT, ride_id BIGINT, taxi_id BIGINT, is_start BOOLEAN, event_time TIMESTAMP"
)


def dynamic_ride_query(rides: DataFrame, ride_queries: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Rows matched by the predicate in force: on the snapshot when it takes effect, then live.

    Snapshot rows are each taxi's newest row at the predicate's ``as_of`` A,
    evaluated with ``watermark`` = A. Live rows have event time in (A, B], B being
    the next predicate's ``as_of``, and see the arrival watermark.
    """
    schedule = predicate_schedule(ride_queries)
    spark = rides.sparkSession
    if not schedule:
        return spark.createDataFrame([], RESULT_SCHEMA)
    dist = distinct_deliveries(rides).withColumn("event_time", ride_event_time())
    times = spark.createDataFrame([(int(q), a) for q, a, _, _ in schedule], "_qid BIGINT, _as_of TIMESTAMP")
    match = predicate_case(schedule)

    snap = snapshot_as_of(dist, times).withColumn("watermark", F.col("_as_of"))
    snap_hits = snap.filter(match).select(
        F.col("_qid").alias("query_id"), F.lit("snapshot").alias("origin"),
        "seq", "ride_id", "taxi_id", "is_start", "event_time",
    )

    live = arrival_watermark(dist, "event_time", delay_seconds, source=rides).withColumn("_qid", predicate_in_force(schedule))
    live_hits = live.filter(F.col("_qid").isNotNull() & match).select(
        F.col("_qid").alias("query_id"), F.lit("live").alias("origin"),
        "seq", "ride_id", "taxi_id", "is_start", "event_time",
    )
    return snap_hits.unionByName(live_hits).select(*RESULT_COLUMNS)


def predicate_echo(ride_queries: DataFrame) -> DataFrame:
    """Each predicate with the time it takes effect and until when, for an echo sink."""
    spark = ride_queries.sparkSession
    rows = [(int(q), a, b, t) for q, a, b, t in predicate_schedule(ride_queries)]
    return spark.createDataFrame(rows, "query_id BIGINT, as_of TIMESTAMP, until TIMESTAMP, predicate STRING")


# --- nearest taxi --------------------------------------------------------------------------


def location_points(location_queries: DataFrame) -> DataFrame:
    return location_queries.select(
        "query_id", F.col("seq").alias("q_seq"), F.col("event_time").alias("q_time"),
        F.col("longitude").alias("q_lon"), F.col("latitude").alias("q_lat"),
    )


def nearest_taxi(rides: DataFrame, location_queries: DataFrame) -> DataFrame:
    """Per location query, the END nearest to it among ENDs arriving after it; ties to lowest seq."""
    ends = rides.filter(~F.col("is_start")).select(F.col("seq").alias("end_seq"), "taxi_id", "ride_id", "end_lon", "end_lat")
    return nearest_later(ends, location_points(location_queries)).select("query_id", "taxi_id", "ride_id", "end_seq", "km")


QUERY_TTL_SECONDS = 15 * 60
BEST_TTL_SECONDS = 8 * 60 * 60

IMPROVEMENTS = "query_id BIGINT, end_seq BIGINT, taxi_id BIGINT, ride_id BIGINT, km FLOAT, end_us BIGINT"
REGISTERED = "query_id BIGINT, q_seq BIGINT, q_time TIMESTAMP, q_lon FLOAT, q_lat FLOAT, best_km FLOAT, best_until BIGINT"


def _improvements(best_ttl_us: int):
    """Builds the step over rows in order of (query, end_seq); it holds one best answer, also across batches."""

    def step(batches):
        query = best_km = best_until = None
        for pdf in batches:
            ids, km, end_us, wm, known_km, known_until = (
                pdf[c].to_numpy() for c in ("query_id", "km", "end_us", "wm_us", "best_km", "best_until")
            )
            keep = []
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else []
            for at, end in zip(starts, [*starts[1:], len(ids)]):
                if ids[at] != query:
                    query, best_km, best_until = ids[at], *((None, None) if pd.isna(known_km[at]) else (known_km[at], int(known_until[at])))
                while at < end:
                    if best_km is not None:  # on to the next row that is nearer or finds the best answer forgotten
                        better = (km[at:end] < best_km) | (wm[at:end] >= best_until)
                        if not better.any():
                            break
                        at += int(better.argmax())
                    keep.append(at)
                    best_km, best_until = km[at], int(end_us[at]) + best_ttl_us
                    at += 1
            yield pdf.iloc[keep][["query_id", "end_seq", "taxi_id", "ride_id", "km", "end_us"]]

    return step


def until_swept(queries: DataFrame, later: DataFrame, ttl_seconds: int = QUERY_TTL_SECONDS) -> DataFrame:
    """Adds ``q_until``: the seq of the first of the ``later`` queries whose time is over ``ttl_seconds`` after the query's.

    A running minimum from the newest time backwards gives the first arrival of all that are late enough.
    Only where that one came before the query itself, out of order, are the later queries searched.
    """
    sweeps = later.select(F.col("q_seq").alias("l_seq"), F.unix_micros("q_time").alias("_at"))
    asked = queries.withColumn("_at", F.unix_micros("q_time") + F.lit(ttl_seconds * 1_000_000))
    both = asked.withColumn("_is_query", F.lit(True)).unionByName(sweeps.withColumn("_is_query", F.lit(False)), allowMissingColumns=True)
    marked = running(
        both, [], ["_at", "_is_query"], range_block(both, "_at"), [Running("q_until", "min", F.col("l_seq"))], reverse=True,
    ).where("_is_query").select(*queries.columns, "_at", "q_until")
    overtaken = F.coalesce(F.col("q_until") <= F.col("q_seq"), F.lit(False))
    searched = control_join(
        marked.where(overtaken).drop("q_until"), sweeps.withColumnRenamed("_at", "l_at"), (F.col("l_seq") > F.col("q_seq")) & (F.col("l_at") > F.col("_at")), how="left",
    ).groupBy(*queries.columns).agg(F.min("l_seq").alias("q_until"))
    return marked.where(~overtaken).drop("_at").unionByName(searched)


def _while_registered(ends: DataFrame, registered: DataFrame, source: DataFrame) -> DataFrame:
    """Each END with the queries that are registered when it arrives.

    The arrival order is cut into about as many blocks as there are queries, and a query is
    copied into the blocks that it lives through, so an END meets only the queries of its block.
    """
    block = range_block(source.select("seq"), "seq", blocks=max(1, registered.count()))
    until = F.coalesce("q_until", F.lit((1 << 63) - 1))
    lives = registered.withColumn("seq", F.col("q_seq")).withColumn("_first", block).withColumn("seq", until).withColumn("_last", block)
    lives = lives.withColumn("_block", F.explode(F.sequence("_first", "_last"))).drop("seq", "_first", "_last")
    lives = F.broadcast(lives) if fits_broadcast(lives) else lives
    alive = (F.col("end_seq") > F.col("q_seq")) & (F.col("end_seq") < until)
    placed = ends.withColumn("_block", block).withColumnRenamed("seq", "end_seq")
    return placed.join(lives, "_block").where(alive)


def improved_answers(ends: DataFrame, registered: DataFrame, source: DataFrame, best_ttl_seconds: int = BEST_TTL_SECONDS) -> DataFrame:
    """The ENDs that improve a query's best answer while it is registered.

    ``ends`` carry the rides watermark that stood before them; ``registered`` queries their
    ``q_until`` and the best answer known so far, if any; ``source`` is a frame whose ``seq`` covers that
    of the ENDs. The pairs are sorted by query and arrival on the cluster, and then read in batches, so no task holds a whole query.
    """
    pairs = _while_registered(ends.select("seq", "taxi_id", "ride_id", "end_lon", "end_lat", "end_time", "watermark"), registered, source)
    measured = pairs.select(
        "query_id", "end_seq", "taxi_id", "ride_id", geo.planar_km("q_lon", "q_lat", "end_lon", "end_lat").cast("float").alias("km"),
        F.unix_micros("end_time").alias("end_us"), F.unix_micros("watermark").alias("wm_us"), "best_km", "best_until",
    )
    in_order = measured.repartition("query_id").sortWithinPartitions("query_id", "end_seq")
    return in_order.mapInPandas(_improvements(best_ttl_seconds * 1_000_000), IMPROVEMENTS)


def nearest_taxi_expiring(
    rides: DataFrame,
    location_queries: DataFrame,
    query_ttl_seconds: int = QUERY_TTL_SECONDS,
    best_ttl_seconds: int = BEST_TTL_SECONDS,
    delay_seconds: float = 60.0,
) -> DataFrame:
    """Strict improvements of each query's nearest taxi while the query is registered.

    A query is unregistered by the first later query more than ``query_ttl`` after
    it (longitude 0 only sweeps); its best answer is forgotten once the rides
    watermark reaches ``best_ttl`` after the last improvement.
    """
    q = location_points(location_queries)
    fresh = q.filter(F.col("q_lon") != 0).withColumns({"best_km": F.lit(None).cast("float"), "best_until": F.lit(None).cast("long")})
    all_rows = distinct_deliveries(rides).withColumn("event_time", ride_event_time())
    marked = arrival_watermark(all_rows, "event_time", delay_seconds, source=rides).filter(~F.col("is_start"))
    checkpoint_root(rides.sparkSession)
    registered = until_swept(fresh, q, query_ttl_seconds).checkpoint()  # a row per query, counted and read below
    return improved_answers(marked, registered, rides, best_ttl_seconds).drop("end_us")


# --- shape rules ------------------------------------------------------------------------------


def items_by_rule(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Each item once for every rule that names its shape, as its first shape, its second, or both."""
    r = rules.select(
        "rule_id", "first_shape", "second_shape", F.explode(F.array_distinct(F.array("first_shape", "second_shape"))).alias("shape"),
    )
    return items.join(r, "shape").select(
        "rule_id", "color", "item_id", "seq",
        (F.col("shape") == F.col("first_shape")).alias("is_first"), (F.col("shape") == F.col("second_shape")).alias("is_second"),
    )


def with_next_partner(tagged: DataFrame) -> DataFrame:
    """Adds ``partner``, the next item of the rule's second shape and the same colour: a reverse running value, computed blockwise on ``seq``."""
    return running(
        tagged, ["rule_id", "color"], ["seq"], range_block(tagged, "seq"),
        [Running("partner", "last", F.when(F.col("is_second"), F.col("item_id")), inclusive=False)],
        reverse=True,
    )


def rule_pair_matches(items: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule (a, b) and colour, every a-item paired with the first later b-item.

    All a-items waiting when a b arrives pair with it; with a = b each item pairs
    with the next one. Shapes compare exactly.
    """
    return with_next_partner(items_by_rule(items, rules)).filter("is_first and partner is not null").select(
        "rule_id", "color", F.col("item_id").alias("first_item_id"), F.col("partner").alias("second_item_id")
    )


def run_ongoing_rides(spark: SparkSession, folder: str) -> DataFrame:
    return ongoing_rides(read_table(spark, folder, "rides"), read_table(spark, folder, "ride_queries"))


def run_dynamic_ride_query(spark: SparkSession, folder: str) -> DataFrame:
    return dynamic_ride_query(read_table(spark, folder, "rides"), read_table(spark, folder, "ride_queries"))


def run_nearest_taxi(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_taxi(read_table(spark, folder, "rides"), read_table(spark, folder, "location_queries"))


def run_nearest_taxi_expiring(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_taxi_expiring(read_table(spark, folder, "rides"), read_table(spark, folder, "location_queries"))


def run_rule_pair_matches(spark: SparkSession, folder: str) -> DataFrame:
    return rule_pair_matches(read_table(spark, folder, "shape_items"), read_table(spark, folder, "shape_rules"))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

ONGOING_RIDES_SQL = f"""
SELECT request_id, taxi_id, ride_id, driver_id, start_time, seq FROM (
  SELECT r.query_id AS request_id, r.as_of, r.min_minutes, d.*
  FROM ride_queries r JOIN (SELECT *, {q.EVENT_TIME} AS et FROM (SELECT DISTINCT * FROM rides)) d
    ON r.kind = 'request' AND d.et <= r.as_of
  QUALIFY row_number() OVER (PARTITION BY r.query_id, d.taxi_id ORDER BY d.et DESC, d.is_start, d.seq) = 1)
WHERE is_start AND {q.millis('start_time', 'as_of')} // 60000 >= min_minutes
"""

NEAREST_TAXI_SQL = f"""
SELECT query_id, arg_min(taxi_id, (km, end_seq)) AS taxi_id, arg_min(ride_id, (km, end_seq)) AS ride_id,
       arg_min(end_seq, (km, end_seq)) AS end_seq, min(km) AS km
FROM (SELECT q.query_id, e.taxi_id, e.ride_id, e.seq AS end_seq,
             {q.km('q.longitude', 'q.latitude', 'e.end_lon', 'e.end_lat')} AS km
      FROM location_queries q JOIN (SELECT DISTINCT * FROM rides WHERE NOT is_start) e ON e.seq > q.seq)
GROUP BY query_id
"""

RULE_PAIR_MATCHES_SQL = """
SELECT rule_id, color, first_item_id, second_item_id FROM (
  SELECT r.rule_id, a.color, a.item_id AS first_item_id,
         (SELECT b.item_id FROM shape_items b
          WHERE b.color = a.color AND b.shape = r.second_shape AND b.seq > a.seq
          ORDER BY b.seq LIMIT 1) AS second_item_id
  FROM shape_rules r JOIN shape_items a ON a.shape = r.first_shape)
WHERE second_item_id IS NOT NULL
"""
