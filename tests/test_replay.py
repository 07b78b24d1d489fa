"""Topic dumps: line parsing, defaults, failures, merge order and counts."""

import datetime as dt
import json

import pytest
from conftest import RECORD_SCHEMA, T0

from reelflow.operators import ordering, replay

LINES = "file_name string, line_no bigint, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_defaults_and_stripping(spark):
    # Made-up dump lines covering the defaults and the white space rules.
    rows = [
        ("playback.events.jsonl", 1, json.dumps({"key": "u1", "value": "{}", "ts_ms": 5})),
        ("playback.events.jsonl", 2, "  \r"),
        ("playback.events.jsonl", 3, "\t" + json.dumps({"value": "x"}) + " \r"),
        ("content.catalog.jsonl", 1, json.dumps({"key": None, "value": None, "ts_ms": None})),
        ("content.catalog.jsonl", 2, '{"key": "c\\u00e9", "value": "café", "ts_ms": 7.9}'),
        ("notes.txt", 1, "not a dump line"),
    ]
    scanned = replay.dump_scan(_lines(spark, rows)).orderBy("file_name", "line_no").collect()
    got = [(r["topic"], r["line_no"], r["key"], r["value"], r["ts_ms"]) for r in scanned]
    assert got == [("content.catalog", 1, "", None, 0), ("content.catalog", 2, "cé", "café", 7),
                   ("playback.events", 1, "u1", "{}", 5), ("playback.events", 3, "", "x", 0)]


@pytest.mark.parametrize("bad", ["[1, 2]", "plain text", '{"key": "u1"'])
def test_malformed_line_fails(spark, bad):
    # Deliberately broken dump line, made up for the test.
    with pytest.raises(Exception, match="malformed dump line"):
        replay.dump_scan(_lines(spark, [("x.jsonl", 1, bad)])).collect()


def test_merge_order_and_counts(spark):
    rows = [("b.jsonl", 1, json.dumps({"key": "k", "value": "v1", "ts_ms": 2000})),
            ("a.jsonl", 1, json.dumps({"key": "k", "value": "v2", "ts_ms": 2000})),
            ("a.jsonl", 2, json.dumps({"key": "k", "value": "v3", "ts_ms": 1000})),
            ("a.jsonl", 3, json.dumps({"key": "k", "value": "v3", "ts_ms": 1000}))]
    scanned = replay.dump_scan(_lines(spark, rows))
    merged = replay.dump_merge(scanned).orderBy("seq").collect()
    assert [(r["seq"], r["topic"], r["value"]) for r in merged] == [(0, "a", "v3"), (1, "a", "v3"), (2, "a", "v2"),
                                                                     (3, "b", "v1")]
    counts = {r["topic"]: r["messages"] for r in replay.topic_counts(scanned).collect()}
    assert counts == {"a": 3, "b": 1, None: 4}


def test_read_dump_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    (folder / "playback.events.jsonl").write_text(
        json.dumps({"key": "u", "value": "p", "ts_ms": 3}) + "\n\n" + json.dumps({"key": "u", "value": "q"}) + "\n")
    (folder / "readme.txt").write_text("ignored\n")
    scanned = replay.dump_scan(replay.read_dump_folder(spark, str(folder))).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"], r["ts_ms"]) for r in scanned] == [(1, "p", 3), (3, "q", 0)]
    out = str(tmp_path / "out")
    counts = {r["topic"]: r["messages"] for r in replay.replay(replay.dump_merge(
        replay.dump_scan(replay.read_dump_folder(spark, str(folder)))), out).collect()}
    assert counts == {"playback.events": 2, None: 2}


def test_line_numbers_go_on_across_the_splits_of_a_file(spark, tmp_path):
    for name, lines in (("a", 500), ("b", 30)):
        (tmp_path / f"{name}.jsonl").write_text("".join(f"{name} line {i + 1}\r\n" if i % 7 else "\n" for i in range(lines)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = replay.read_dump_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {(f"{name}.jsonl", i + 1, f"{name} line {i + 1}\r" if i % 7 else "")
                for name, lines in (("a", 500), ("b", 30)) for i in range(lines)}
    assert {tuple(r) for r in rows} == expected and len(rows) == 530


def test_records_without_a_time_are_numbered_in_several_ranges(spark):
    rows = [(f"{topic}.jsonl", i, json.dumps({"value": f"{topic}{i}"})) for topic in ("b", "", "7") for i in range(200)]
    merged = replay.dump_merge(replay.dump_scan(_lines(spark, rows))).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in merged] == [
        (n, f"{topic}{i}") for n, (topic, i) in enumerate((t, i) for t in ("", "7", "b") for i in range(200))]


def test_every_topic_name_is_delivered_as_it_is(spark, tmp_path):
    rows = [(f"{topic}.jsonl", 1, json.dumps({"value": topic})) for topic in ("7", "", "a b")]
    merged = replay.dump_merge(replay.dump_scan(_lines(spark, rows)))
    counts = replay.replay(merged, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, counts), key=str) == sorted([("7", 1), ("", 1), ("a b", 1), (None, 3)], key=str)
    written = replay.replayed(spark, str(tmp_path / "out"))
    assert written.columns == list(replay.MERGE_COLUMNS) and {(r.topic, r.value) for r in written.collect()} == {
        ("7", "7"), ("", ""), ("a b", "a b")}
    assert [r.value for t in ("7", "") for r in replay.replay_output(spark, str(tmp_path / "out"), t).collect()] == ["7", ""]


def test_exported_topics_are_read_back(spark, tmp_path):
    """Made-up records with line breaks, quotes, nulls, equal times and times before 1970 survive the way through a dump file."""
    values = ['{"a": "x\\ny"}', "two\nlines\r", "", None, " pad\t", "caf\u00e9 \u2028 \U0001f600 \\ \"q\"", "\x00\x1f", "[1.50]"]
    times = [T0 + dt.timedelta(microseconds=1999)] * 5 + [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), T0, T0]
    rows = [(i, 0, None if i == 3 else f"k{i}", value, at) for i, (value, at) in enumerate(zip(values, times))]
    events = spark.createDataFrame(rows, RECORD_SCHEMA).repartition(3)
    catalog = spark.createDataFrame([(9, 0, "c", None, T0)], RECORD_SCHEMA)
    lines = replay.dump_lines_of({"events": events, "catalog": catalog})
    folder = str(tmp_path / "dumps")
    replay.write_dump_folder(lines, folder, ["events.jsonl", "catalog.jsonl", "none.jsonl"])
    assert sorted(p.name for p in (tmp_path / "dumps").glob("[!.]*")) == ["catalog.jsonl", "events.jsonl", "none.jsonl"]
    written = replay.read_dump_folder(spark, folder)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, lines.collect()))
    found = [(r.topic, r.line_no, r.key, r.value, r.ts_ms) for r in replay.dump_scan(written).orderBy("topic", "line_no").collect()]
    start = int((T0 - dt.datetime(1970, 1, 1)).total_seconds()) * 1000
    order = [5, 6, 7, 0, 1, 2, 3, 4]
    ms = {5: -1, 6: start, 7: start}
    assert found == [("catalog", 1, "c", None, start)] + [
        ("events", place, "" if i == 3 else f"k{i}", values[i], ms.get(i, start + 1)) for place, i in enumerate(order, 1)]


def test_export_keeps_long_texts_compressed(spark, tmp_path, monkeypatch):
    """Neither the numbered lines nor the parts of a file take the room of the plain texts."""
    made = []

    def folder_of(session, name):
        made.append(tmp_path / f"{name}-{len(made)}")
        return str(made[-1])

    monkeypatch.setattr(replay, "fresh_folder", folder_of)
    monkeypatch.setattr(ordering, "fresh_folder", folder_of, raising=False)
    rows = [(i, 0, f"k{i}", "a long text that repeats itself " * 200, T0) for i in range(300)]
    lines = replay.dump_lines_of({"events": spark.createDataFrame(rows, RECORD_SCHEMA)})
    replay.write_dump_folder(lines, str(tmp_path / "dumps"), ["events.jsonl"])
    size = (tmp_path / "dumps" / "events.jsonl").stat().st_size
    assert size > 300 * 6000 and len(made) == 2
    assert all(sum(p.stat().st_size for p in folder.rglob("*") if p.is_file()) < size / 4 for folder in made)


def test_numbers_within_keys_when_one_key_has_most_rows(spark):
    rows = [("big" if i % 10 else f"k{i % 3}", 0, i) for i in range(5000)]
    numbered = ordering.number_rows(spark.createDataFrame(rows, "k string, t long, i long").repartition(7), "n", ("t", "i"), ("k",))
    places = {}
    expected = set()
    for k, _, i in rows:
        places[k] = places.get(k, 0) + 1
        expected.add((k, i, places[k]))
    assert {(r.k, r.i, r.n) for r in numbered.collect()} == expected
