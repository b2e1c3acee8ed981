"""Reading landed text files, writing delimited tables and the side outputs of jobs."""

from __future__ import annotations

import datetime as dt
import os

from eventide.plans import live, rides
from eventide.sources import landing
from eventide.sources.tables import SCHEMAS


def test_read_text_feed_numbers_lines_per_file(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    # Made-up landed files for the test.
    (folder / "a.txt").write_text("first\nsecond\n\nfourth\n")
    (folder / "b.txt").write_text("only\n")
    df = landing.read_text_feed(spark, str(folder), "words")
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in df.collect())
    assert rows == [("a.txt", 1, "first"), ("a.txt", 2, "second"), ("a.txt", 3, ""), ("a.txt", 4, "fourth"),
                    ("b.txt", 1, "only")]
    assert all(r.received_at is not None and r.feed == "words" for r in df.collect())


def test_word_counts_round_trip_as_tab_separated(spark, tmp_path):
    lines = spark.createDataFrame(
        [("words", "w", i, dt.datetime(2024, 4, 1), w) for i, w in enumerate(["Kat", "kat", " kat", "Kat", ""], 1)],
        SCHEMAS["landing_lines"],
    )
    counts = landing.word_count(lines)
    out = str(tmp_path / "counts")
    landing.write_tab_separated(counts, out)
    back = landing.read_tab_separated(spark, out, "word STRING, count BIGINT")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    assert sorted(map(tuple, counts.collect())) == [(" kat", 1), ("Kat", 2), ("kat", 1)]


def test_converted_trips_are_written_in_event_time_order(spark, sf001, tmp_path):
    lines = spark.read.schema(SCHEMAS["landing_lines"]).parquet(os.path.join(sf001, "landing_lines.parquet"))
    out = str(tmp_path / "trips")
    landing.write_converted_trips(landing.convert_raw_trips(lines), out)
    written = [r.value for r in spark.read.text(out).collect()]
    stamps = [w.split(",")[2] for w in written]
    assert len(written) == 2 * lines.filter("feed = 'trips'").count()
    assert stamps == sorted(stamps)


def test_global_sort_late_output_complements_the_result(spark, sf001):
    table = spark.read.schema(SCHEMAS["rides"]).parquet(os.path.join(sf001, "rides.parquet"))
    on_time = rides.global_event_sort(table)
    late = rides.global_event_sort_late(table)
    assert on_time.count() + late.count() == table.select("seq").distinct().count()
    assert on_time.join(late, "seq").count() == 0


def test_predicates_are_echoed_with_their_lifetimes(spark, sf001):
    queries = spark.read.schema(SCHEMAS["ride_queries"]).parquet(os.path.join(sf001, "ride_queries.parquet"))
    echo = live.predicate_echo(queries).orderBy("as_of").collect()
    assert len(echo) == queries.filter("kind = 'predicate'").count()
    assert all(a.until == b.as_of for a, b in zip(echo, echo[1:]))
    assert echo[-1].until is None


def test_word_files_keep_spaces_and_case(spark, tmp_path):
    folder = tmp_path / "words"
    folder.mkdir()
    # Made-up word file for the test.
    (folder / "w.txt").write_text(" kat\nKat\nkat \n\nçat\n")
    words = [r.word for r in landing.read_word_files(spark, str(folder)).collect()]
    assert words == [" kat", "Kat", "kat ", "", "çat"]
