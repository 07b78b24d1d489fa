"""Streaming jobs: batch equals stream, restarts neither lose nor recount,
late rows and catalog changes behave like the running application."""

import datetime as dt
import json
import os
import time

import pytest
from compare import rows_of_spark
from conftest import RECORD_SCHEMA, T0, event, iso

from reelflow.plans import queries as q
from reelflow.streaming import corrections, jobs, watching


def _write_batches(spark, folder, name, batches):
    """Write each list of rows as its own Parquet file, in arrival order."""
    table = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    stage = os.path.join(folder, "_stage", name)
    for i, rows in enumerate(batches):
        out = os.path.join(stage, f"b{i:03d}")
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(table, f"part-{i:03d}.parquet")
        os.link(os.path.join(out, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _rows(payloads, start_offset, start_time, key="u"):
    return [(start_offset + i, 0, key, json.dumps(p) if isinstance(p, dict) else p,
             start_time + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)]


@pytest.fixture
def split_folder(spark, tmp_path):
    """Three batches of made-up events: plays (one repeated across batches),
    buffering bursts and junk; plus a catalog that changes between batches."""
    folder = str(tmp_path / "tables")
    plays_a = [event(event_id=f"p{i}", content_id="c-1") for i in range(5)] + ["not json"]
    plays_b = [event(event_id="p0", content_id="c-1"), event(event_id="p9", content_id="c-2"),
               event(event_id="p10", content_id="c-1")]
    burst = [event(event_id=f"b{i}", event_type="BUFFERING") for i in range(31)]
    _write_batches(spark, folder, "playback_records", [
        _rows(plays_a, 1, T0), _rows(plays_b, 100, T0 + dt.timedelta(minutes=1)),
        _rows(burst, 200, T0 + dt.timedelta(minutes=2))])
    _write_batches(spark, folder, "catalog_records", [
        [(1, 0, "c-1", json.dumps({"content_id": "c-1", "title": "One", "genre": "G"}), T0 - dt.timedelta(days=1))],
        [(2, 0, "c-1", json.dumps({"content_id": "c-1", "title": "Uno", "genre": "G"}), T0 + dt.timedelta(seconds=30)),
         (3, 0, "c-2", None, T0)]])
    return folder


def _same(a, b):
    cols = b.columns
    assert rows_of_spark(a.select(*cols))[1] == rows_of_spark(b)[1]


def test_views_counter_equals_batch_and_survives_restart(spark, split_folder, tmp_path):
    root = str(tmp_path / "views")
    first = jobs.views_counter_stream(spark, split_folder, root=root, max_files_per_trigger=1)
    _same(first, q.views_by_content(spark, split_folder))
    again = jobs.views_counter_stream(spark, split_folder, root=root, max_files_per_trigger=1)
    _same(again, first)
    assert {r["content_id"]: r["count"] for r in first.collect()} == {"c-1": 6, "c-2": 1}


def test_ingest_puts_each_record_on_one_side(spark, split_folder, tmp_path):
    root = str(tmp_path / "ingest")
    valid = jobs.event_ingest_dlq(spark, split_folder, root=root, max_files_per_trigger=1)
    dead = jobs.dead_letter_output(spark, root)
    assert valid.count() + dead.count() == 40
    assert dead.collect()[0]["raw"] == "not json"
    jobs.event_ingest_dlq(spark, split_folder, root=root, max_files_per_trigger=1)
    assert jobs.dead_letter_output(spark, root).count() == 1


def test_storm_alert_stream_publishes_while_open(spark, split_folder, tmp_path):
    root = str(tmp_path / "alerts")
    final = jobs.storm_alert_stream(spark, split_folder, root=root, max_files_per_trigger=1)
    _same(final, q.storm_alert_stream_replay(spark, split_folder))
    assert [r["buffering_count"] for r in final.collect()] == [31]


def test_trending_stream_sees_catalog_changes(spark, split_folder, tmp_path):
    root = str(tmp_path / "trending")
    final = jobs.trending_stream(spark, split_folder, root=root, max_files_per_trigger=1)
    _same(final, q.trending_stream_replay(spark, split_folder))
    titles = {r["title"] for r in final.where("content_id = 'c-1'").collect()}
    assert titles == {"Uno"}


def test_catalog_upsert_equals_snapshot_and_is_idempotent(spark, split_folder, tmp_path):
    root = str(tmp_path / "catalog")
    table = jobs.catalog_upsert(spark, split_folder, root=root, max_files_per_trigger=1)
    _same(table, q.catalog_snapshot(spark, split_folder))
    _same(jobs.catalog_upsert(spark, split_folder, root=root, max_files_per_trigger=1), table)


def test_sessions_stream_drops_events_far_behind(spark, tmp_path):
    folder = str(tmp_path / "tables")
    now = T0
    batches = [
        _rows([event(event_id="a", timestamp=iso(now))], 1, now),
        _rows([event(event_id="late", timestamp=iso(now - dt.timedelta(minutes=200))),
               event(event_id="b", timestamp=iso(now + dt.timedelta(minutes=40)))], 10, now + dt.timedelta(minutes=1)),
    ]
    _write_batches(spark, folder, "playback_records", batches)
    got = jobs.viewing_sessions_stream(spark, folder, root=str(tmp_path / "s"), max_files_per_trigger=1)
    _same(got, q.viewing_sessions_stream_replay(spark, folder))
    assert got.count() == 2


def test_application_outputs_match_batch_messages(spark, split_folder, tmp_path):
    root = str(tmp_path / "app")
    messages = jobs.playback_analytics_app(spark, split_folder, root=root, max_files_per_trigger=1)
    by_output = {}
    for row in messages.collect():
        by_output.setdefault(row["output"], []).append(row)
    assert set(by_output) == {"grp00.dlq", "grp00.views.by-title", "grp00.trending", "grp00.alerts.qoe"}
    assert len(by_output["grp00.dlq"]) == 1
    views = {r["message_key"]: json.loads(r["value"])["count"] for r in by_output["grp00.views.by-title"]}
    assert views == {"c-1": 6, "c-2": 1}
    alert = json.loads(by_output["grp00.alerts.qoe"][0]["value"])
    assert alert["bufferingCount"] == 31 and alert["windowStart"].endswith(":00Z")
    again = jobs.playback_analytics_app(spark, split_folder, root=root, max_files_per_trigger=1)
    assert again.count() == messages.count()


def _published_alerts(messages):
    return sorted(json.dumps(json.loads(r["value"]), sort_keys=True)
                  for r in messages.where("output = 'grp00.alerts.qoe'").collect())


def test_every_alert_from_the_threshold_on_is_published(spark, split_folder, tmp_path):
    root = str(tmp_path / "alerts")
    jobs.storm_alert_stream(spark, split_folder, root=root, max_files_per_trigger=1)
    published = spark.read.parquet(os.path.join(root, "grp00.alerts.qoe"))
    assert sorted(r["buffering_count"] for r in published.collect()) == [30, 31]
    _same(published.drop("batch_id", "message_key", "value"), q.storm_alert_updates(spark, split_folder).drop("offset"))


def test_application_keeps_alerts_when_batches_have_many_files(spark, tmp_path):
    """Ingested batches of two files each give the alerts and windows of the whole table."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = str(tmp_path / "tables")
    records = spark.read.parquet(os.path.join(source, "playback_records.parquet")).orderBy("record_ts", "offset")
    rows = [tuple(r) for r in records.select("offset", "partition", "key", "value", "record_ts").collect()]
    size = -(-len(rows) // 6)
    _write_batches(spark, folder, "playback_records", [rows[i:i + size] for i in range(0, len(rows), size)])
    spark.read.parquet(os.path.join(source, "catalog_records.parquet")).write.parquet(
        os.path.join(folder, "catalog_records.parquet"))
    split = jobs.playback_analytics_app(spark, folder, root=str(tmp_path / "split"), max_files_per_trigger=2)
    expected = sorted((r["content_id"], r["region"], r["buffering_count"])
                      for r in q.storm_alert_stream_replay(spark, folder).collect())
    got = [json.loads(v) for v in _published_alerts(split)]
    assert expected and sorted((a["contentId"], a["region"], a["bufferingCount"]) for a in got) == expected
    trending = split.where("output = 'grp00.trending'").count()
    assert trending == q.trending_stream_replay(spark, folder).count()


def test_repeated_ingestion_batch_changes_nothing(spark, split_folder, tmp_path):
    root = str(tmp_path / "app")
    first = jobs.playback_analytics_app(spark, split_folder, root=root, max_files_per_trigger=1)
    handler = jobs._ingest_handler(jobs.StateTables(spark, root), "grp00")
    handler(spark.read.parquet(os.path.join(split_folder, "playback_records.parquet", "part-002.parquet")), 2)
    again = jobs.playback_analytics_app(spark, split_folder, root=root, max_files_per_trigger=1)
    _same(again, first)


def test_running_application_takes_up_new_events(spark, split_folder, tmp_path):
    sent = []
    running = jobs.start_application(spark, split_folder, str(tmp_path / "live"), processing_time="1 second",
                                     sink=lambda output, rows: sent.extend((output, r["message_key"], r["value"])
                                                                           for r in rows.collect()))

    def wait_for(count):
        wait_until(lambda: any(o == "grp00.views.by-title" and json.loads(v)["count"] == count for o, _, v in list(sent)))

    def wait_until(arrived):
        end = time.monotonic() + 90
        while time.monotonic() < end and not arrived():
            assert all(query.exception() is None for query in running)
            time.sleep(0.5)
        assert time.monotonic() < end

    try:
        wait_for(6)
        new = _rows([event(event_id="new", content_id="c-1")], 900, T0 + dt.timedelta(minutes=3))
        spark.createDataFrame(new, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(
            os.path.join(split_folder, "playback_records.parquet"))
        wait_for(7)
        wait_until(lambda: any(o == "grp00.alerts.qoe" for o, _, _ in list(sent)))
    finally:
        for query in running:
            query.stop()
    assert {output for output, _, _ in sent} >= {"grp00.dlq", "grp00.views.by-title", "grp00.alerts.qoe"}


def test_live_endpoint_answers_from_running_state(spark, split_folder, tmp_path):
    # Request 1 falls in the second batch's arrival span, so it is answered
    # from the state that batch commits (which includes its later play).
    requests = spark.createDataFrame([
        (1, T0 + dt.timedelta(seconds=10), "c-1"), (2, T0 + dt.timedelta(hours=1), "c-1"),
        (3, T0, ""), (4, T0, None), (5, T0 + dt.timedelta(hours=1), "C-1")],
        "request_id bigint, requested_at timestamp, content_id string")
    requests.coalesce(1).write.parquet(os.path.join(split_folder, "view_requests.parquet"))
    answers = {r["request_id"]: (r["found"], r["count"]) for r in
               jobs.live_views_endpoint(spark, split_folder, root=str(tmp_path / "ep"),
                                        max_files_per_trigger=1).collect()}
    assert answers == {1: (True, 6), 2: (True, 6), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_repeated_ids_are_dropped_across_batches_and_restarts(spark, tmp_path):
    """Ids are new once, also if an older record comes in a later batch or after a restart."""
    folder, root = str(tmp_path / "tables"), str(tmp_path / "views")

    def batch(ids, content, offset):
        return _rows([event(event_id=i, content_id=content) for i in ids], offset, T0 + dt.timedelta(seconds=offset))

    _write_batches(spark, folder, "playback_records", [batch("aabc", "c-1", 100), batch("abd", "c-2", 10)])
    jobs.views_counter_stream(spark, folder, root=root, max_files_per_trigger=1)
    late = spark.createDataFrame(batch("ade", "c-3", 300), RECORD_SCHEMA).coalesce(1)
    late.write.mode("append").parquet(os.path.join(folder, "playback_records.parquet"))
    counts = jobs.views_counter_stream(spark, folder, root=root, max_files_per_trigger=1)
    assert {r["content_id"]: r["count"] for r in counts.collect()} == {"c-1": 3, "c-2": 1, "c-3": 1}


def test_superseded_state_versions_are_removed(spark, tmp_path):
    table = jobs.StateTables(spark, str(tmp_path))
    for i in range(5):
        table.replace("counts", i, spark.range(i))
    assert table.versions("counts") == [2, 3, 4]
    again = jobs.StateTables(spark, str(tmp_path))  # a later run leaves alone what it did not make
    for i in range(4, 9):
        again.replace("counts", i, spark.range(i))
    assert again.versions("counts") == [2, 3, 4, 6, 7, 8]


def test_watch_lists_follow_events_and_catalog(spark, tmp_path):
    """Made-up events: late and repeated ones move nothing back, and a restart takes up new events and titles."""
    folder, root = str(tmp_path / "tables"), str(tmp_path / "watching")

    def seen(content, seconds, position, user="u"):
        return event(user_id=user, content_id=content, position_seconds=position, timestamp=iso(T0 + dt.timedelta(seconds=seconds)))

    def title(offset, key, length, minutes=0):
        value = {"content_id": key, "title": key.upper(), "duration_seconds": length}
        return offset, 0, key, json.dumps(value) if length != "deleted" else None, T0 + dt.timedelta(minutes=minutes)

    _write_batches(spark, folder, "playback_records", [
        _rows([seen("a", 50, 70), seen("b", 60, 100), seen("c", 60, 5), seen("gone", 99, 1), seen("a", 0, 0, "")], 1, T0),
        _rows([seen("a", 40, 90), seen("b", 60, 100), seen("c", 60, 9)], 20, T0 + dt.timedelta(minutes=1))])
    _write_batches(spark, folder, "catalog_records", [[title(1, "a", 100), title(2, "b", 100), title(3, "c", None)]])
    lists = watching.continue_watching(spark, folder, root, max_files_per_trigger=1).collect()
    assert {(r.user_id, r["rank"], r.content_id, r.title, r.position_seconds, r.duration_seconds) for r in lists} == {
        ("u", 1, "c", "C", 9, None), ("u", 2, "a", "A", 70, 100), ("", 1, "a", "A", 0, 100)}

    for name, rows in (("playback_records", _rows([seen("c", 100, 10)], 40, T0 + dt.timedelta(minutes=2))),
                       ("catalog_records", [title(4, "a", "deleted", 5), title(5, "b", 101, 5)])):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    lists = watching.continue_watching(spark, folder, root).collect()
    assert {(r.user_id, r["rank"], r.content_id, r.position_seconds) for r in lists} == {("u", 1, "c", 10), ("u", 2, "b", 100)}
    published = spark.read.parquet(os.path.join(root, "grp00.continue-watching")).where("batch_id = 2").collect()
    assert [(json.loads(r.message_key), json.loads(r.value)["positionSeconds"]) for r in published] == [
        ({"userId": "u", "contentId": "c"}, 10)]


def test_corrections_reach_the_outputs_they_correct(spark, tmp_path):
    """Made-up late plays and late buffering are missing in the live outputs until these are corrected."""
    folder, root = str(tmp_path / "tables"), str(tmp_path / "live")
    hours = dt.timedelta(hours=4)
    on_time = [event(event_id="p0")] + [event(event_id=f"b{i}", event_type="BUFFERING") for i in range(29)]
    later = [event(event_id=f"n{kind}", event_type=kind, content_id="c-9", timestamp=iso(T0 + hours)) for kind in ("PLAY", "BUFFERING")]
    late = [event(event_id="p1"), event(event_id="b29", event_type="BUFFERING"), event(event_id="p2", content_id="c-2")]
    _write_batches(spark, folder, "playback_records", [_rows(on_time, 1, T0), _rows(later, 50, T0 + hours),
                                                       _rows(late, 60, T0 + hours + dt.timedelta(minutes=1))])
    _write_batches(spark, folder, "catalog_records", [[(1, 0, "c-2", json.dumps({"content_id": "c-2", "title": "Two"}), T0)]])
    found = corrections.live_output_corrections(spark, folder, root, max_files_per_trigger=1).collect()
    assert sorted((r.output, r.message_key, r.published_count or 0, r.correct_count) for r in found) == sorted(
        [("alerts.qoe", "c-0001|APAC", 0, 30)] + [("trending", "c-0001", 1, 2), ("trending", "c-2", 0, 1)] * 10)
    state = jobs.StateTables(spark, root)
    _same(jobs.final_trending(state, "grp00"), q.trending_rows(spark, folder))
    _same(jobs.final_alerts(state, "grp00"), q.storm_alerts(spark, folder))
    assert corrections.publish_corrections(spark, folder, root).isEmpty()


def test_corrections_decode_the_records_once(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    _write_batches(spark, folder, "playback_records", [_rows([event(event_id="p0")], 1, T0)])
    _write_batches(spark, folder, "catalog_records", [[(1, 0, "c-2", json.dumps({"content_id": "c-2", "title": "Two"}), T0)]])
    decoded = []
    classify = jobs.validation.classify
    monkeypatch.setattr(jobs.validation, "classify", lambda *args, **more: decoded.append(1) or classify(*args, **more))
    assert corrections.live_output_corrections(spark, folder, str(tmp_path / "live")).isEmpty()
    assert len(decoded) == 1


def test_corrections_go_on_where_the_live_jobs_stopped(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "live")
    buffering = [event(event_id=f"b{i}", event_type="BUFFERING") for i in range(30)]
    _write_batches(spark, folder, "playback_records", [_rows([event(event_id="p0"), *buffering], 1, T0)])
    _write_batches(spark, folder, "catalog_records", [[(1, 0, "c-2", json.dumps({"content_id": "c-2", "title": "Two"}), T0)]])
    jobs.trending_stream(spark, folder, root)
    jobs.storm_alert_stream(spark, folder, root)
    assert corrections.live_output_corrections(spark, folder, root).isEmpty()


def test_ingestion_holds_no_batch_in_memory(spark, tmp_path):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before, during = set(held()), []
    state = jobs.StateTables(spark, str(tmp_path / "state"), lambda output, rows: during.append(set(held()) - before))
    batch = spark.createDataFrame(_rows([event(event_id="p0"), event(event_id="p1", device="none")], 1, T0), RECORD_SCHEMA)
    jobs._ingest_handler(state, "g")(batch, 0)
    assert during == [set()]
    assert jobs.dead_letter_output(spark, state.root, "g").count() == state.all("valid_events", jobs.valid_schema(spark)).count() == 1
