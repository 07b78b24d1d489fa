"""Analytics cases on small hand-built inputs: dedup, windows, alerts,
sessions, catalog enrichment and the stream-time rules."""

import datetime as dt
import json

from conftest import RECORD_SCHEMA, T0, event, iso, records, timed_records

from reelflow import config
from reelflow.operators import alerts, catalog, ordering, plays, sessions, stream_time, trending, validation


def _valid(raw):
    return validation.valid_events(validation.classify(raw))


def test_duplicate_play_counts_once(spark):
    raw = records(spark, [event(), event(), event(event_id="ev-2")])
    views = plays.views_by_content(plays.unique_plays(_valid(raw))).collect()
    assert [(r["content_id"], r["count"]) for r in views] == [("c-0001", 2)]


def test_heartbeat_does_not_hide_play(spark):
    raw = records(spark, [event(event_type="HEARTBEAT"), event()])
    unique = plays.unique_plays(_valid(raw)).collect()
    assert len(unique) == 1 and unique[0]["offset"] == 2


def test_first_arrival_wins_even_when_payload_differs(spark):
    raw = records(spark, [event(content_id="c-A"), event(content_id="c-B")])
    unique = plays.unique_plays(_valid(raw)).collect()
    assert unique[0]["content_id"] == "c-A"
    dropped = plays.dropped_duplicate_plays(validation.classify(raw)).collect()
    assert [(r["offset"], r["kept_offset"], r["same_payload"]) for r in dropped] == [(2, 1, False)]


def test_one_play_falls_in_ten_windows(spark):
    raw = records(spark, [event()])
    rows = trending.hopping_views(plays.unique_plays(_valid(raw))).orderBy("window_start").collect()
    assert len(rows) == 10
    assert rows[0]["window_start"] == dt.datetime(2026, 3, 2, 11, 51)
    assert rows[-1]["window_start"] == dt.datetime(2026, 3, 2, 12, 0)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=10) for r in rows)


def test_trending_placeholders_and_null_title(spark):
    raw = records(spark, [event(content_id="c-known"), event(event_id="e2", content_id="c-null"),
                          event(event_id="e3", content_id="c-missing"), event(event_id="e4", content_id="c-gone")])
    # A made-up catalog: one title, one null title, one deleted item.
    cat = spark.createDataFrame([
        (1, 0, "c-known", json.dumps({"content_id": "c-known", "title": "Known", "genre": "Drama"}), T0),
        (2, 0, "c-null", json.dumps({"content_id": "c-null", "title": None, "genre": "Doc"}), T0),
        (3, 0, "c-gone", json.dumps({"content_id": "c-gone", "title": "Gone", "genre": "X"}), T0),
        (4, 0, "c-gone", None, T0 + dt.timedelta(seconds=1)),
    ], RECORD_SCHEMA)
    snapshot = catalog.catalog_snapshot(catalog.decode_catalog(cat))
    rows = trending.trending(trending.hopping_views(plays.unique_plays(_valid(raw))), snapshot).collect()
    by_content = {r["content_id"]: (r["title"], r["genre"]) for r in rows}
    assert by_content == {"c-known": ("Known", "Drama"), "c-null": (None, "Doc"),
                          "c-missing": (config.UNKNOWN_TITLE, config.UNKNOWN_GENRE),
                          "c-gone": (config.UNKNOWN_TITLE, config.UNKNOWN_GENRE)}
    assert len(rows) == 40


def test_malformed_catalog_value_fails(spark):
    cat = spark.createDataFrame([(1, 0, "c-1", '{"title": "x", "duration_seconds": "long"}', T0)], RECORD_SCHEMA)
    try:
        catalog.catalog_snapshot(catalog.decode_catalog(cat)).collect()
    except Exception as e:
        assert "malformed catalog value" in str(e)
    else:
        raise AssertionError("a malformed catalog value must fail the job")


def test_catalog_state_as_of(spark):
    cat = spark.createDataFrame([
        (1, 0, "c-1", json.dumps({"title": "Old", "genre": "G"}), T0),
        (2, 0, "c-1", json.dumps({"title": "New", "genre": "G"}), T0 + dt.timedelta(minutes=10)),
        (3, 0, "c-1", None, T0 + dt.timedelta(minutes=20)),
    ], RECORD_SCHEMA)
    probes = spark.createDataFrame([("c-1", T0 - dt.timedelta(seconds=1), 0), ("c-1", T0, 1),
                                    ("c-1", T0 + dt.timedelta(minutes=15), 2),
                                    ("c-1", T0 + dt.timedelta(minutes=25), 3)], "content_id string, t timestamp, i int")
    rows = catalog.catalog_state_at(catalog.decode_catalog(cat), probes, "content_id", "t").orderBy("i").collect()
    assert [(r["_matched"], r["title"]) for r in rows] == [(False, None), (True, "Old"), (True, "New"),
                                                          (False, None)]


def _buffering(n, minute=0, region="APAC", start_id=0):
    t = T0 + dt.timedelta(minutes=minute, seconds=5)
    return [event(event_id=f"b{start_id + i}", event_type="BUFFERING", region=region, timestamp=iso(t))
            for i in range(n)]


def test_storm_threshold(spark):
    raw = records(spark, _buffering(29) + _buffering(30, minute=1, start_id=100)
                  + _buffering(15, minute=2, region="EU-FR", start_id=200)
                  + _buffering(15, minute=2, region="EU-DE", start_id=300))
    rows = alerts.storm_alerts(alerts.buffering_per_minute(_valid(raw))).collect()
    assert [(r["window_start"], r["buffering_count"]) for r in rows] == [(T0 + dt.timedelta(minutes=1), 30)]


def test_duplicate_buffering_counts_twice_unless_dedup(spark):
    items = _buffering(29)
    items.append(items[0])
    raw = records(spark, items)
    valid = _valid(raw)
    assert alerts.storm_alerts(alerts.buffering_per_minute(valid)).collect()[0]["buffering_count"] == 30
    assert alerts.storm_alerts_dedup(valid).count() == 0


def test_storm_episodes_merge_consecutive_minutes(spark):
    raw = records(spark, _buffering(30) + _buffering(31, minute=1, start_id=100)
                  + _buffering(32, minute=3, start_id=200))
    episodes = alerts.storm_episodes(alerts.storm_alerts(alerts.buffering_per_minute(_valid(raw))))
    rows = sorted((r["minutes"], r["peak_count"], r["total_buffering"]) for r in episodes.collect())
    assert rows == [(1, 32, 32), (2, 31, 61)]


def test_sessions_gap_rule(spark):
    def at(minutes, eid, etype="PLAY"):
        return event(event_id=eid, event_type=etype, timestamp=iso(T0 + dt.timedelta(minutes=minutes)))
    raw = records(spark, [at(0, "a"), at(30, "b"), at(31, "c", "STOP"), at(71, "d")])
    rows = sessions.sessions(sessions.first_arrivals(_valid(raw))).orderBy("session_start").collect()
    assert [(r["event_count"], r["duration_seconds"]) for r in rows] == [(3, 31 * 60.0), (1, 0.0)]


def test_sessions_match_a_plain_window_on_many_buckets(spark):
    # Events over several hours for two users, so sessions cross hour buckets.
    items = []
    for i in range(200):
        minute = (i * 7) % 600 + (i % 3) * 0.5
        items.append(event(event_id=f"e{i}", user_id=f"u{i % 2}", content_id=f"c{i % 5}",
                           timestamp=iso(T0 + dt.timedelta(minutes=minute))))
    valid = _valid(records(spark, items))
    got = {(r["user_id"], r["session_start"], r["event_count"]) for r in
           sessions.sessions(sessions.first_arrivals(valid)).collect()}
    rows = sorted(((r["user_id"], r["event_time"], r["event_id"]) for r in valid.collect()))
    expect, last, start, count = set(), {}, {}, {}
    for user, t, _ in rows:
        if user in last and (t - last[user]) <= dt.timedelta(minutes=30):
            count[user] += 1
        else:
            if user in start:
                expect.add((user, start[user], count[user]))
            start[user], count[user] = t, 1
        last[user] = t
    for user in start:
        expect.add((user, start[user], count[user]))
    assert got == expect


def test_running_max_matches_brute_force(spark):
    rows = [(i, T0 + dt.timedelta(seconds=37 * i), T0 + dt.timedelta(minutes=(i * 13) % 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "offset bigint, record_ts timestamp, event_time timestamp")
    got = {r["offset"]: r["stream_time"] for r in ordering.running_max(df, "event_time", "stream_time").collect()}
    best = None
    for i, _, t in rows:
        best = t if best is None or t > best else best
        assert got[i] == best


def test_running_count_matches_brute_force(spark):
    rows = [(i, T0 + dt.timedelta(seconds=11 * i), f"c{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "offset bigint, record_ts timestamp, content_id string")
    got = {r["offset"]: r["n"] for r in ordering.running_count(df, "n", ["content_id"]).collect()}
    seen = {}
    for i, _, c in rows:
        seen[c] = seen.get(c, 0) + 1
        assert got[i] == seen[c]


def test_late_play_counts_only_in_open_windows(spark):
    now = T0
    items = [(event(event_id="now", timestamp=iso(now + dt.timedelta(seconds=30))), now)]
    for eid, minutes in (("m179", 179), ("m185", 185), ("m200", 200)):
        items.append((event(event_id=eid, timestamp=iso(now + dt.timedelta(seconds=30) - dt.timedelta(minutes=minutes))),
                      now + dt.timedelta(seconds=len(items))))
    unique = plays.unique_plays(_valid(timed_records(spark, items)))
    counted = {r["event_id"]: r["windows_counted"] for r in stream_time.grace_dropped_plays(unique).collect()}
    assert counted == {"m185": 5, "m200": 0}
    windows = stream_time.counted_play_windows(unique)
    per_play = {r["event_id"]: r["n"] for r in windows.groupBy("event_id").count().withColumnRenamed("count", "n")
                .collect()}
    assert per_play == {"now": 10, "m179": 10, "m185": 5}
    assert plays.views_by_content(unique).collect()[0]["count"] == 4


def test_storm_updates_publish_each_crossing(spark):
    raw = records(spark, _buffering(31))
    updates = stream_time.storm_alert_updates(_valid(raw)).orderBy("offset").collect()
    assert [r["buffering_count"] for r in updates] == [30, 31]


def test_final_storm_alerts_read_each_record_once(spark):
    buffering = [event(event_id=f"b{i}", event_type="BUFFERING") for i in range(30)]
    closing = event(event_id="last", event_type="BUFFERING", timestamp=iso(T0 + dt.timedelta(minutes=9)))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = records(spark, [*buffering, closing]).mapInArrow(counted, RECORD_SCHEMA)
    assert [r["buffering_count"] for r in stream_time.final_storm_alerts(_valid(raw)).collect()] == [30]
    assert read.value == 31
