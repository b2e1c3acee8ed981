"""Parsing of landed text feeds into typed tables, with bad lines quarantined.

The input is a table of landed lines (``feed, file_name, line_no, received_at,
line``), as a text-file source produces it. Every parser returns the typed good
lines and, separately, the bad lines with a ``reason``; nothing is inferred and
nothing is silently dropped. All parsing is native column expressions
(``split``, ``try_cast``, ``try_to_timestamp``), so it runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import Running, range_block, running
from eventide.session import scratch_path
from eventide.sources.results import stored
from eventide.sources.tables import read_table

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Local time followed by a zone offset written Z, +HH:MM or +HHMM.
ZONED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[XXX][XX][X]"
LINE_KEYS = ["file_name", "line_no"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def feed(lines: DataFrame, name: str) -> DataFrame:
    return lines.filter(F.col("feed") == name)


def read_text_feed(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Reads landed text files as lines with file name, 1-based line number and landing time.

    A file may be read in several splits, packed into partitions in any order;
    lines are numbered per file by (split start offset, position within the
    split) with a blockwise running count. The landing time is the file's
    modification time (file listing only; contents are not read twice).
    """
    raw = (
        spark.read.text(path)
        .withColumn("file_name", _uri(F.input_file_name()))
        .withColumn("_split", F.input_file_block_start())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    numbered = running(
        raw, ["file_name"], ["_split", "_pos"], range_block(raw, "_split"),
        [Running("line_no", "sum", F.lit(1).cast("long"))],
    )
    meta = spark.read.format("binaryFile").load(path).select(
        _uri(F.col("path")).alias("file_name"), F.col("modificationTime").alias("received_at")
    )
    return numbered.join(meta, "file_name", "left").select(
        F.lit(feed_name).alias("feed"), "file_name", F.col("line_no").cast("long"), "received_at",
        F.col("value").alias("line"),
    )


def _uri(path):
    """One spelling for local file URIs (``file:///x`` and ``file:/x`` name the same file)."""
    return F.regexp_replace(path, "^file:/+", "file:///")


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    """Splits each line once into ``_f``; the field expressions then read that array."""
    return lines.withColumn("_f", fields)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _strip_trailing_empty(line: Column) -> Column:
    """Drops trailing empty fields, as a split that discards trailing empties does."""
    return F.regexp_replace(line, ",+$", "")


def _int_field(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def _float_or_zero(text: Column) -> Column:
    """Empty text is 0; anything else must parse as a float (null marks a bad value)."""
    return F.when(text == "", F.lit(0.0).cast("float")).otherwise(text.try_cast("float"))


def _partition(parsed: DataFrame, reason: Column, good_cols: list, base_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    tagged = parsed.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select(*good_cols)
    bad = tagged.filter(F.col("reason").isNotNull()).select(*base_cols, "reason")
    return good, bad


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, or null when the line is good."""
    expr = None
    for failed, why in checks:
        expr = F.when(failed, F.lit(why)) if expr is None else expr.when(failed, F.lit(why))
    return expr


BASE = ["file_name", "line_no", "line"]


def parse_ride_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ride-event lines of 11 comma fields into typed ride events, and the bad lines.

    Field 3 is always the event's own time: START lines carry start then end
    time, END lines end then start time. Empty coordinates become 0.
    """
    lines = _with_fields(lines, F.split(_strip_trailing_empty(F.col("line")), ",", -1))
    f = F.col("_f")
    tag = _field(f, 1)
    t_own = F.try_to_timestamp(_field(f, 2), F.lit(TIME_FORMAT))
    t_other = F.try_to_timestamp(_field(f, 3), F.lit(TIME_FORMAT))
    parsed = lines.select(
        *BASE, F.size(f).alias("_n"), tag.alias("_tag"),
        _int_field(_field(f, 0), "bigint").alias("ride_id"),
        (tag == "START").alias("is_start"),
        F.when(tag == "START", t_own).otherwise(t_other).alias("start_time"),
        F.when(tag == "START", t_other).otherwise(t_own).alias("end_time"),
        *[_float_or_zero(_field(f, i)).alias(n) for i, n in zip(range(4, 8), ["start_lon", "start_lat", "end_lon", "end_lat"])],
        _int_field(_field(f, 8), "smallint").alias("passenger_cnt"),
        _int_field(_field(f, 9), "bigint").alias("taxi_id"),
        _int_field(_field(f, 10), "bigint").alias("driver_id"),
    )
    reason = _first_failure([
        (F.col("_n") != 11, "field_count"),
        (~F.col("_tag").isin("START", "END"), "bad_tag"),
        (F.col("ride_id").isNull() | F.col("taxi_id").isNull() | F.col("driver_id").isNull(), "bad_id"),
        (F.col("passenger_cnt").isNull(), "bad_passenger_count"),
        (F.col("start_lon").isNull() | F.col("start_lat").isNull() | F.col("end_lon").isNull() | F.col("end_lat").isNull(), "bad_coordinate"),
        (F.col("start_time").isNull() | F.col("end_time").isNull(), "bad_time"),
    ])
    cols = ["file_name", "line_no", "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
            "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]
    return _partition(parsed, reason, cols, BASE)


def parse_fare_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fare lines of 8 comma fields into typed fares, and the bad lines.

    Empty tip or tolls become 0.00; trailing empty fields are dropped first, so an
    empty total makes the line short. Money parses as decimal(12,2).
    """
    lines = _with_fields(lines, F.split(_strip_trailing_empty(F.col("line")), ",", -1))
    f = F.col("_f")

    def money(i: int, empty_is_zero: bool) -> Column:
        text = _field(f, i)
        parsed = text.try_cast("decimal(12,2)")
        return F.when(text == "", F.lit(0).cast("decimal(12,2)")).otherwise(parsed) if empty_is_zero else parsed

    parsed = lines.select(
        *BASE, F.size(f).alias("_n"),
        _int_field(_field(f, 0), "bigint").alias("ride_id"),
        _int_field(_field(f, 1), "bigint").alias("taxi_id"),
        _int_field(_field(f, 2), "bigint").alias("driver_id"),
        F.try_to_timestamp(_field(f, 3), F.lit(TIME_FORMAT)).alias("start_time"),
        _field(f, 4).alias("payment_type"),
        money(5, True).alias("tip"), money(6, True).alias("tolls"), money(7, False).alias("total_fare"),
    )
    reason = _first_failure([
        (F.col("_n") != 8, "field_count"),
        (F.col("ride_id").isNull() | F.col("taxi_id").isNull() | F.col("driver_id").isNull(), "bad_id"),
        (F.col("start_time").isNull(), "bad_time"),
        (F.col("tip").isNull() | F.col("tolls").isNull() | F.col("total_fare").isNull(), "bad_amount"),
    ])
    cols = ["file_name", "line_no", "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]
    return _partition(parsed, reason, cols, BASE)


CAR_FIELDS = {7: "consumption", 9: "speed", 12: "throttle", 19: "engine_load", 20: "longitude", 21: "latitude"}


def parse_car_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Car telemetry lines of 23 fields (split on ',' or ';' plus following spaces)."""
    lines = _with_fields(lines, F.split(F.col("line"), r"[,;]\s*", -1))
    f = F.col("_f")
    parsed = lines.select(
        *BASE, F.size(f).alias("_n"),
        _field(f, 1).alias("id"), _field(f, 0).alias("car_id"),
        F.try_to_timestamp(_field(f, 22), F.lit(ZONED_TIME_FORMAT)).alias("event_time"),
        *[_float_or_zero(_field(f, i)).alias(n) for i, n in CAR_FIELDS.items()],
    )
    numbers = [F.col(n).isNull() for n in CAR_FIELDS.values()]
    any_bad_number = numbers[0]
    for c in numbers[1:]:
        any_bad_number = any_bad_number | c
    reason = _first_failure([
        (F.col("_n") != 23, "field_count"),
        (any_bad_number, "bad_number"),
        (F.col("event_time").isNull(), "bad_time"),
    ])
    cols = ["file_name", "line_no", "id", "car_id", "event_time", "longitude", "latitude",
            "consumption", "speed", "throttle", "engine_load"]
    return _partition(parsed, reason, cols, BASE)


def parse_reading_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key value`` lines split on white space; the value must parse as a double."""
    f = F.split(F.trim(F.col("line"), F.lit(" \t")), r"[ \t]+", -1)
    parsed = lines.select(
        *BASE, "received_at", F.size(f).alias("_n"), _field(f, 0).alias("key"),
        _field(f, 1).try_cast("double").alias("value"), F.trim(F.col("line"), F.lit(" \t")).alias("_trimmed"),
    )
    reason = _first_failure([
        ((F.col("_trimmed") == "") | (F.col("_n") != 2), "token_count"),
        (F.col("value").isNull(), "bad_number"),
    ])
    return _partition(parsed, reason, ["file_name", "line_no", "received_at", "key", "value"], BASE)


def parse_location_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lon, lat`` lines: exactly two comma-separated parts, both floats."""
    f = F.split(F.col("line"), ",", -1)
    parsed = lines.select(
        *BASE, "received_at", F.size(f).alias("_n"),
        F.trim(_field(f, 0)).try_cast("float").alias("longitude"),
        F.trim(_field(f, 1)).try_cast("float").alias("latitude"),
    )
    reason = _first_failure([
        (F.col("_n") != 2, "part_count"),
        (F.col("longitude").isNull() | F.col("latitude").isNull(), "bad_number"),
    ])
    return _partition(parsed, reason, ["file_name", "line_no", "received_at", "longitude", "latitude"], BASE)


def ingest_rides(lines: DataFrame) -> DataFrame:
    return parse_ride_lines(feed(lines, "rides"))[0]


def ingest_fares(lines: DataFrame) -> DataFrame:
    return parse_fare_lines(feed(lines, "fares"))[0]


def ingest_car_events(lines: DataFrame) -> DataFrame:
    """Typed car events with times converted to UTC instants."""
    return parse_car_lines(feed(lines, "cars"))[0]


def ingest_readings(lines: DataFrame) -> DataFrame:
    return parse_reading_lines(feed(lines, "readings"))[0]


def ingest_location_lines(lines: DataFrame) -> DataFrame:
    return parse_location_lines(feed(lines, "locations"))[0]


# --- numbering across files and raw converters -------------------------------------------


def number_lines(lines: DataFrame) -> DataFrame:
    """Adds ``position``: the 1-based index of each line in (file_name, line_no) order.

    Per file, a blockwise running count ranks the lines; per-file totals (one row
    per file) give each file's offset. No step gathers the lines of all files.
    """
    ranked = running(
        lines, ["file_name"], ["line_no"], range_block(lines, "line_no"),
        [Running("_rank", "sum", F.lit(1).cast("long"))],
    )
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    # One row per file: a window over it without partitions is cheap and exact.
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file_name", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    return ranked.join(F.broadcast(offsets), "file_name").withColumn(
        "position", (F.col("_offset") + F.col("_rank")).cast("long")
    ).drop("_offset", "_rank")


def _raw_fields(lines: DataFrame) -> Column:
    return F.split(F.regexp_replace(F.col("line"), "\r", ""), ",", -1)


def convert_raw_trips(lines: DataFrame) -> DataFrame:
    """Raw trip lines into a START and an END ride-event line each, numbered by input line."""
    trips = number_lines(feed(lines, "trips")).withColumn("_f", _raw_fields(lines))

    def fld(i: int) -> Column:  # fields count from 1
        return F.coalesce(F.get(F.col("_f"), i - 1), F.lit(""))

    rid = F.col("position").cast("string")
    coords = [fld(11), fld(12), fld(13), fld(14)]
    start = F.concat_ws(",", rid, F.lit("START"), fld(6), F.lit("1970-01-01 00:00:00"), *coords, fld(8), fld(1), fld(2))
    end = F.concat_ws(",", rid, F.lit("END"), fld(7), fld(6), *coords, fld(8), fld(1), fld(2))
    both = trips.select(
        F.col("position").alias("ride_id"),
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_start"), start.alias("line"), fld(6).alias("_event_time")),
            F.struct(F.lit(False).alias("is_start"), end.alias("line"), fld(7).alias("_event_time")),
        )),
    )
    return both.select("ride_id", "is_start", "line", "_event_time")


def convert_raw_fares(lines: DataFrame) -> DataFrame:
    """Raw fare lines into 8-field fare lines whose ride id is the input line number."""
    fares = number_lines(feed(lines, "trip_fares")).withColumn("_f", _raw_fields(lines))

    def fld(i: int) -> Column:
        return F.coalesce(F.get(F.col("_f"), i - 1), F.lit(""))

    line = F.concat_ws(",", F.col("position").cast("string"), fld(1), fld(2), fld(4), fld(5), fld(9), fld(10), fld(11))
    return fares.select(F.col("position").alias("ride_id"), line.alias("line"))


def write_converted_trips(converted: DataFrame, path: str) -> None:
    """Writes the ride-event lines as text, in event-time order (a range-partitioned sort)."""
    converted.orderBy("_event_time", "ride_id", F.col("is_start").desc()).select("line").write.text(path)


def write_lines(df: DataFrame, path: str) -> None:
    df.select("line").write.text(path)


# --- words ----------------------------------------------------------------------------------


def word_count(lines: DataFrame) -> DataFrame:
    """Lines per word in the word feed; each line is one word, exactly as written."""
    words = feed(lines, "words").filter(F.col("line") != "")
    return words.groupBy(F.col("line").alias("word")).agg(F.count(F.lit(1)).alias("count"))


TSV_OPTIONS = {"sep": "\t", "header": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_tab_separated(df: DataFrame, path: str) -> None:
    """Writes a tab-separated table; values keep their leading and trailing spaces."""
    df.write.options(**TSV_OPTIONS).csv(path)


def read_tab_separated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a table written by :func:`write_tab_separated` with a declared schema."""
    return spark.read.schema(schema).options(**TSV_OPTIONS).csv(path)


def read_word_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads word files, one word per line exactly as written, with a declared one-column schema."""
    return spark.read.schema("word STRING").text(path)


def blocklist_filter(lines: DataFrame) -> DataFrame:
    """Word lines that pass the block list: dropped once the same text was blocked earlier.

    The control side is reduced to the first blocking time per word before the
    join, so each word's blocks cost one row.
    """
    blocks = feed(lines, "blocked_words").groupBy(F.col("line").alias("_word")).agg(
        F.min("received_at").alias("_blocked_at")
    )
    data = feed(lines, "words")
    joined = data.join(blocks, data["line"] == blocks["_word"], "left")
    passing = joined.filter(F.col("_blocked_at").isNull() | (F.col("_blocked_at") >= F.col("received_at")))
    return passing.select("file_name", "line_no", F.col("line").alias("word"))


def moving_average(lines: DataFrame) -> DataFrame:
    """Mean of each key's last two readings (the current one included), in arrival order."""
    readings = ingest_readings(lines)
    prev = running(
        readings, ["key"], ["received_at", "file_name", "line_no"], range_block(readings, "received_at"),
        [Running("_prev", "last", F.col("value"), inclusive=False)],
    )
    avg = F.when(F.col("_prev").isNull(), F.col("value")).otherwise((F.col("value") + F.col("_prev")) / 2)
    return prev.select("file_name", "line_no", "key", avg.alias("average"))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def _ingested(job: str, parsed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Writes the typed rows, and bad lines with file, line number and reason to a quarantine."""
    good, bad = parsed
    return stored(job, rows=good, quarantine=bad)


def run_ingest_rides(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested("ingest_rides", parse_ride_lines(feed(_lines(spark, folder), "rides")))


def run_ingest_fares(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested("ingest_fares", parse_fare_lines(feed(_lines(spark, folder), "fares")))


def run_ingest_car_events(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested("ingest_car_events", parse_car_lines(feed(_lines(spark, folder), "cars")))


def run_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested("ingest_readings", parse_reading_lines(feed(_lines(spark, folder), "readings")))


def run_ingest_location_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _ingested("ingest_location_lines", parse_location_lines(feed(_lines(spark, folder), "locations")))


def run_convert_raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the converted lines as text in event-time order, and returns them with their ride ids."""
    converted = convert_raw_trips(_lines(spark, folder))
    write_converted_trips(converted, scratch_path(spark, "convert_raw_trips"))
    return converted.drop("_event_time")


def run_convert_raw_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the converted lines as text, and returns them with their ride ids."""
    converted = convert_raw_fares(_lines(spark, folder))
    write_lines(converted, scratch_path(spark, "convert_raw_fares"))
    return converted


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the counts as a tab-separated table and reads them back."""
    path = scratch_path(spark, "word_count")
    write_tab_separated(word_count(_lines(spark, folder)), path)
    return read_tab_separated(spark, path, "word STRING, count BIGINT")


def run_blocklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    return blocklist_filter(_lines(spark, folder))


def run_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return moving_average(_lines(spark, folder))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

WORD_COUNT_SQL = """
SELECT line AS word, count(*) AS count FROM landing_lines WHERE feed = 'words' AND line <> '' GROUP BY line
"""

BLOCKLIST_FILTER_SQL = """
SELECT d.file_name, d.line_no, d.line AS word FROM landing_lines d
WHERE d.feed = 'words' AND NOT EXISTS (
  SELECT 1 FROM landing_lines c
  WHERE c.feed = 'blocked_words' AND c.line = d.line AND c.received_at < d.received_at)
"""

CONVERT_RAW_FARES_SQL = """
SELECT pos AS ride_id, concat_ws(',', CAST(pos AS VARCHAR), f[1], f[2], f[4], f[5], f[9], f[10], f[11]) AS line
FROM (SELECT row_number() OVER (ORDER BY file_name, line_no) AS pos,
             string_split(replace(line, chr(13), ''), ',') AS f
      FROM landing_lines WHERE feed = 'trip_fares')
"""

CONVERT_RAW_TRIPS_SQL = """
WITH t AS (SELECT row_number() OVER (ORDER BY file_name, line_no) AS pos,
                  string_split(replace(line, chr(13), ''), ',') AS f
           FROM landing_lines WHERE feed = 'trips')
SELECT pos AS ride_id, true AS is_start,
       concat_ws(',', CAST(pos AS VARCHAR), 'START', coalesce(f[6], ''), '1970-01-01 00:00:00', coalesce(f[11], ''),
                 coalesce(f[12], ''), coalesce(f[13], ''), coalesce(f[14], ''), coalesce(f[8], ''),
                 coalesce(f[1], ''), coalesce(f[2], '')) AS line FROM t
UNION ALL
SELECT pos, false,
       concat_ws(',', CAST(pos AS VARCHAR), 'END', coalesce(f[7], ''), coalesce(f[6], ''), coalesce(f[11], ''),
                 coalesce(f[12], ''), coalesce(f[13], ''), coalesce(f[14], ''), coalesce(f[8], ''),
                 coalesce(f[1], ''), coalesce(f[2], '')) FROM t
"""

INGEST_READINGS_SQL = """
SELECT file_name, line_no, received_at, toks[1] AS key, TRY_CAST(toks[2] AS DOUBLE) AS value FROM (
  SELECT *, regexp_split_to_array(trim(line, E' \\t'), '[ \\t]+') AS toks FROM landing_lines WHERE feed = 'readings')
WHERE trim(line, E' \\t') <> '' AND len(toks) = 2 AND TRY_CAST(toks[2] AS DOUBLE) IS NOT NULL
"""

MOVING_AVERAGE_SQL = f"""
SELECT file_name, line_no, key,
       CASE WHEN p IS NULL THEN value ELSE (value + p) / 2 END AS average
FROM (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY received_at, file_name, line_no) AS p
      FROM ({INGEST_READINGS_SQL}))
"""

INGEST_LOCATION_LINES_SQL = """
SELECT file_name, line_no, received_at, TRY_CAST(trim(p[1]) AS FLOAT) AS longitude,
       TRY_CAST(trim(p[2]) AS FLOAT) AS latitude
FROM (SELECT *, string_split(line, ',') AS p FROM landing_lines WHERE feed = 'locations')
WHERE len(p) = 2 AND TRY_CAST(trim(p[1]) AS FLOAT) IS NOT NULL AND TRY_CAST(trim(p[2]) AS FLOAT) IS NOT NULL
"""

_INTEGER_RE = "'^[+-]?[0-9]+$'"


def _sql_int(field: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, {_INTEGER_RE}) THEN TRY_CAST({field} AS {type_name}) END"


def _sql_float0(field: str) -> str:
    return f"CASE WHEN {field} = '' THEN CAST(0 AS FLOAT) ELSE TRY_CAST(trim({field}) AS FLOAT) END"


def _sql_time(field: str) -> str:
    return f"try_strptime({field}, '%Y-%m-%d %H:%M:%S')"


INGEST_RIDES_SQL = f"""
WITH p AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM landing_lines WHERE feed = 'rides'),
t AS (
  SELECT file_name, line_no, len(f) AS n, f[2] AS tag,
         {_sql_int('f[1]', 'BIGINT')} AS ride_id,
         {_sql_time('f[3]')} AS t_own, {_sql_time('f[4]')} AS t_other,
         {_sql_float0('f[5]')} AS start_lon, {_sql_float0('f[6]')} AS start_lat,
         {_sql_float0('f[7]')} AS end_lon, {_sql_float0('f[8]')} AS end_lat,
         {_sql_int('f[9]', 'SMALLINT')} AS passenger_cnt,
         {_sql_int('f[10]', 'BIGINT')} AS taxi_id, {_sql_int('f[11]', 'BIGINT')} AS driver_id
  FROM p)
SELECT file_name, line_no, ride_id, tag = 'START' AS is_start,
       CASE WHEN tag = 'START' THEN t_own ELSE t_other END AS start_time,
       CASE WHEN tag = 'START' THEN t_other ELSE t_own END AS end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
FROM t
WHERE n = 11 AND tag IN ('START', 'END') AND ride_id IS NOT NULL AND taxi_id IS NOT NULL
  AND driver_id IS NOT NULL AND passenger_cnt IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL
  AND end_lon IS NOT NULL AND end_lat IS NOT NULL AND t_own IS NOT NULL AND t_other IS NOT NULL
"""

INGEST_FARES_SQL = f"""
WITH p AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM landing_lines WHERE feed = 'fares'),
t AS (
  SELECT file_name, line_no, len(f) AS n,
         {_sql_int('f[1]', 'BIGINT')} AS ride_id, {_sql_int('f[2]', 'BIGINT')} AS taxi_id,
         {_sql_int('f[3]', 'BIGINT')} AS driver_id, {_sql_time('f[4]')} AS start_time, f[5] AS payment_type,
         CASE WHEN f[6] = '' THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST(f[6] AS DECIMAL(12,2)) END AS tip,
         CASE WHEN f[7] = '' THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST(f[7] AS DECIMAL(12,2)) END AS tolls,
         TRY_CAST(f[8] AS DECIMAL(12,2)) AS total_fare
  FROM p)
SELECT file_name, line_no, ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare
FROM t
WHERE n = 8 AND ride_id IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL AND start_time IS NOT NULL
  AND tip IS NOT NULL AND tolls IS NOT NULL AND total_fare IS NOT NULL
"""

INGEST_CAR_EVENTS_SQL = f"""
WITH p AS (
  SELECT file_name, line_no, regexp_split_to_array(line, '[,;]\\s*') AS f FROM landing_lines WHERE feed = 'cars'),
t AS (
  SELECT file_name, line_no, len(f) AS n, f[2] AS id, f[1] AS car_id,
         coalesce(try_strptime(f[23], '%Y-%m-%dT%H:%M:%S%z'), try_strptime(f[23], '%Y-%m-%dT%H:%M:%SZ')) AS event_time,
         {_sql_float0('f[21]')} AS longitude, {_sql_float0('f[22]')} AS latitude,
         {_sql_float0('f[8]')} AS consumption, {_sql_float0('f[10]')} AS speed,
         {_sql_float0('f[13]')} AS throttle, {_sql_float0('f[20]')} AS engine_load
  FROM p)
SELECT file_name, line_no, id, car_id, event_time, longitude, latitude, consumption, speed, throttle, engine_load
FROM t
WHERE n = 23 AND event_time IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND consumption IS NOT NULL AND speed IS NOT NULL AND throttle IS NOT NULL AND engine_load IS NOT NULL
"""
