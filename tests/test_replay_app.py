"""A replay through the running application, stopped half-way, gives what batch jobs give on the whole dump."""

import datetime as dt
import json

from conftest import T0, event
from pyspark.sql import functions as F

from reelflow.operators import plays, sessions, stream_time, validation
from reelflow.streaming.replay import DumpFeed, replay_dump


def made_up_dump():
    """Dump lines with repeated messages, a buffering storm, an unreadable message and a catalog."""
    def line(at, payload, key="u-1"):
        return json.dumps({"key": key, "value": payload if isinstance(payload, str) else json.dumps(payload),
                           "ts_ms": int((T0 + dt.timedelta(seconds=at)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)})

    lines = [line(60 * i, event(event_id=f"p{i}", user_id=f"u{i % 3}", content_id=f"c-{i % 2}")) for i in range(0, 120, 9)]
    lines += [line(3600 + i, event(event_id=f"b{i}", event_type="BUFFERING", user_id="u1")) for i in range(33)]
    lines += lines[3:6] + [line(4000, "broken"), line(9000, event(event_id="p0", user_id="u0", content_id="c-0"))]
    catalog = [line(-100, {"content_id": "c-0", "title": "Old", "genre": "Drama"}, "c-0"),
               line(3000, {"content_id": "c-0", "title": "New", "genre": None}, "c-0")]
    return [("playback.events.jsonl", i, text) for i, text in enumerate(lines)] + [
        ("content.catalog.jsonl", i, text) for i, text in enumerate(catalog)] + [("other.jsonl", 0, line(0, "x"))]


def test_stopped_replay_goes_on_without_loss_or_repeats(spark, tmp_path):
    dump = spark.createDataFrame(made_up_dump(), "file_name string, line_no long, line string")
    root = str(tmp_path / "replay")
    replay_dump(spark, dump, root, steps=3, stop_after=2)
    assert DumpFeed(spark, root).waiting() == [2]
    messages = [(r.output, r.message_key, json.loads(r.value)) for r in replay_dump(spark, dump, root).collect()]
    by_output = {}
    for output, _, value in messages:
        by_output.setdefault(output, []).append(value)

    records = spark.read.parquet(f"{root}/replay/incoming/*")
    valid = validation.valid_events(validation.classify(records)).withColumn("event_time", F.col("record_ts"))
    unique = plays.unique_plays(valid)
    views = {(r.content_id, r["count"]) for r in plays.views_by_content(unique).collect()}
    assert {(v["contentId"], v["count"]) for v in by_output["grp00.views.by-title"]} == views
    windows = stream_time.trending_stream_counts(unique).collect()
    assert sorted((v["contentId"], v["windowStart"], v["count"]) for v in by_output["grp00.trending"]) == sorted(
        (r.content_id, f"{r.window_start:%Y-%m-%dT%H:%M:%SZ}", r["count"]) for r in windows)
    assert {v["title"] for v in by_output["grp00.trending"]} == {"Old", "New", "titre inconnu"}
    assert [v["bufferingCount"] for v in by_output["grp00.alerts.qoe"]] == [33]
    assert [v["raw"] for v in by_output["grp00.dlq"]] == ["broken"]
    expected = sessions.sessions(sessions.first_arrivals(valid)).collect()
    assert sorted((v["userId"], v["sessionStart"], v["eventCount"]) for v in by_output["grp00.sessions"]) == sorted(
        (r.user_id, f"{r.session_start:%Y-%m-%dT%H:%M:%S}.000Z", r.event_count) for r in expected)
    assert {r.topic: r.messages for r in DumpFeed(spark, root).counts().collect()} == {
        "playback.events": 52, "content.catalog": 2, "other": 1, None: 55}
