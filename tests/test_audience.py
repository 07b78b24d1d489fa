"""Audience reports, recovered dead letters and catalog churn on made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from conftest import T0, event, records, timed_records
from pyspark.sql import functions as F

from reelflow.operators import alerts, audience, recovery, suggestions, validation

VALID = ("event_id string, event_type string, user_id string, content_id string, region string, position_seconds int, "
         "event_time timestamp, record_ts timestamp, offset long")


def valid_events(spark, rows):
    """Events from (type, user, content, region, seconds after T0), each with an id of its own."""
    return spark.createDataFrame([(f"e{i}", kind, user, content, region, 0, T0 + dt.timedelta(seconds=at), T0, i)
                                  for i, (kind, user, content, region, at) in enumerate(rows)], VALID)


def test_titles_watched_together_by_somebody_who_played_everything(spark):
    played = {"all": {f"c{i}" for i in range(40)}, "": {"c1", "c2"}, "u": {"c2", "c1", "c9"}, "one": {"c3"}}
    plays = spark.createDataFrame([(u, c) for u, cs in played.items() for c in cs for _ in range(2)], "user_id string, content_id string")
    shared = Counter(pair for cs in played.values() for a, b in combinations(sorted(cs), 2) for pair in ((a, b), (b, a)))
    expected = set()
    for content in {a for a, _ in shared}:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == content)[:5]
        expected |= {(content, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    for piece in (3, 1000):
        assert {tuple(r) for r in audience.co_watched_titles(plays, 5, piece).collect()} == expected


def test_viewer_in_two_regions_counts_once_in_total(spark):
    rows = [("PLAY", "a", "c", "APAC", 0), ("HEARTBEAT", "a", "c", "EU-FR", 59), ("PLAY", "b", "c", "APAC", 1), ("PLAY", "", "c", "APAC", 60)]
    found = {(r.minute, r.region): r.viewers for r in audience.concurrent_viewers(valid_events(spark, rows)).collect()}
    later = T0 + dt.timedelta(minutes=1)
    assert found == {(T0, "APAC"): 2, (T0, "EU-FR"): 1, (T0, None): 2, (later, "APAC"): 1, (later, None): 1}


def test_storm_impact_at_the_edges_of_its_intervals(spark):
    storm = [("BUFFERING", f"u{i % 5}", "c", "APAC", 60 + i) for i in range(30)]
    rows = storm + [
        ("PLAY", "early", "c", "APAC", 59), ("PLAY", "first", "c", "APAC", 60), ("PLAY", "late", "c", "APAC", 120),
        ("PLAY", "elsewhere", "c", "EU-FR", 70), ("PLAY", "u0", "c", "EU-FR", 120),  # stayed, at the very end of the storm
        ("STOP", "u1", "c", "APAC", 120 + 1800), ("STOP", "u2", "c", "APAC", 120 + 1801), ("PLAY", "u3", "other", "APAC", 130)]
    found = audience.storm_impact(valid_events(spark, rows), lambda valid: alerts.storm_episodes(
        alerts.storm_alerts(alerts.buffering_per_minute(valid)))).collect()
    assert [(r.viewers, r.affected_viewers, r.left_viewers) for r in found] == [(6, 5, 3)]


def test_retention_counts_the_furthest_point(spark):
    valid = spark.createDataFrame([("c", "a", 10), ("c", "a", 59), ("c", "b", 200), ("c", "", 0), ("none", "a", 5)],
                                  "content_id string, user_id string, position_seconds int")
    snapshot = spark.createDataFrame([("c", 100), ("none", 0)], "content_id string, duration_seconds int")
    found = {r.percent: r.viewers for r in audience.audience_retention(valid, snapshot).collect()}
    assert found == {p: 3 if p == 0 else 2 if p <= 50 else 1 for p in range(0, 101, 10)}


def test_late_event_rewrites_only_its_own_day(spark, tmp_path):
    snapshot = spark.createDataFrame([("c", "Title", None)], "content_id string, title string, genre string")
    day = 86_400
    rows = [("PLAY", "a", "c", "APAC", 0), ("HEARTBEAT", "a", "c", "APAC", day), ("PLAY", "b", "d", "APAC", day)]
    path = str(tmp_path / "daily")
    audience.refresh_daily_titles(valid_events(spark, rows), snapshot, valid_events(spark, rows), path)
    before = {f.parent.name: f.stat().st_mtime_ns for f in (tmp_path / "daily").glob("day=*/*.parquet")}
    late = [("PLAY", "z", "c", "APAC", 5)]
    audience.refresh_daily_titles(valid_events(spark, rows + late), snapshot, valid_events(spark, late), path)
    after = {f.parent.name: f.stat().st_mtime_ns for f in (tmp_path / "daily").glob("day=*/*.parquet")}
    assert {d for d in after if after[d] != before[d]} == {"day=2026-03-02"}
    kept = spark.read.parquet(path).select(*audience.DAILY_COLUMNS)
    whole = audience.daily_title_report(valid_events(spark, rows + late), snapshot)
    assert sorted(map(str, kept.collect())) == sorted(map(str, whole.collect()))
    assert {(r.content_id, r.title, r.genre) for r in whole.collect()} == {("c", "Title", None), ("d", "titre inconnu", "genre inconnu")}


def test_dead_letters_won_back_and_kept(spark):
    payloads = [event(event_id="1", event_type=" play\n"), event(event_id="1", event_type="PLAY", region="apac"),
                event(event_id="2"), event(event_id="2", device="web"), event(event_id="3", region="MARS"), "not json",
                event(event_id="4", device=None), event(event_id="5", event_type=" PLAY")]
    records = timed_records(spark, [(p, T0 + dt.timedelta(seconds=i)) for i, p in enumerate(payloads)])
    classified = validation.classify(records)
    recovered, rest = recovery.split_dead_letters(classified)
    found = recovery.with_new_views(recovered, validation.valid_events(classified))
    assert {(r.offset, r.event_type, r.device, r.region, r.new_view) for r in found.collect()} == {
        (1, "PLAY", "WEB", "APAC", True), (2, "PLAY", "WEB", "APAC", False), (4, "PLAY", "WEB", "APAC", False)}
    assert {(r.offset, r.raw) for r in rest.collect()} == {(r.offset, r.value) for r in records.collect() if r.offset in (5, 6, 7, 8)}


def test_screens_at_once_by_brute_force(spark):
    """Made-up events of few users, with gaps at the limit, single events and screens that take over from each other."""
    rng = random.Random(5)
    rows = [("HEARTBEAT", user, rng.choice("ab"), rng.choice(["APAC", "EU-FR"]), rng.randrange(0, 9000, 30))
            for user, n in (("busy", 400), ("", 60), ("calm", 5)) for _ in range(n)]
    rows += [("PLAY", "relay", "a", "APAC", t) for t in (0, 90, 181)] + [("PLAY", "relay", "b", "APAC", t) for t in (90, 91)]
    times = defaultdict(set)
    for _, user, content, region, at in rows:
        times[user, region, content].add(at)
    viewings = defaultdict(list)
    for (user, *_), seen in times.items():
        for at in sorted(seen):
            if viewings[user] and viewings[user][-1][2] is seen and at - viewings[user][-1][1] <= 90:
                viewings[user][-1][1] = at
            else:
                viewings[user].append([at, at, seen])
    expected = {}
    for user, spans in viewings.items():
        streams = {at: sum(a <= at <= b for a, b, _ in spans) for at in range(9001)}
        peak = max(streams.values())
        if peak > 1:
            shared = sum(sum(a <= at and at + 1 <= b for a, b, _ in spans) > 1 for at in range(9000))
            expected[user] = peak, T0 + dt.timedelta(seconds=min(at for at in streams if streams[at] == peak)), shared
    valid = valid_events(spark, rows).withColumn("device", F.lit("TV"))
    found = {r.user_id: (r.peak_streams, r.peak_at, r.shared_seconds) for r in audience.shared_accounts(valid).collect()}
    assert found == expected and found["relay"] == (2, T0 + dt.timedelta(seconds=90), 0)


def test_fields_that_players_send(spark):
    """Made-up payloads with repeated, escaped and unknown names, and values that are no single object."""
    values = ['{"a": 1, "a": "1", "a": 2, "": null}', '{"\\u0061": 1.5e3, "A ": {"a": 1, "a": 2}, "l": [], "t": true}', "{}", "[1]", None, "",
              '{"a": 1} {"a": 1}', '{"a": 1', '{"a": "' + "x" * 100_000 + '"}']
    found = {(r.field, r.type): (r.records, (r.first_seen - T0).seconds, (r.last_seen - T0).seconds)
             for r in validation.payload_field_profile(records(spark, values)).collect()}
    assert found == {("a", "number"): (2, 0, 1), ("a", "string"): (2, 0, 8), ("", "null"): (1, 0, 0), ("A ", "object"): (1, 1, 1),
                     ("l", "array"): (1, 1, 1), ("t", "boolean"): (1, 1, 1)}


def test_suggestions_follow_taste_and_leave_out_what_was_played(spark):
    """Made-up viewers of two kinds, one who played nearly everything and one who played only titles that are gone."""
    played = {f"{kind}{i}": {f"{kind}-{(i + k) % 6}" for k in range(4)} for kind in ("crime", "music") for i in range(40)}
    played |= {"all": {f"{kind}-{i}" for kind in ("crime", "music") for i in range(6)}, "": {"crime-0"}, "old": {"gone-1", "gone-2"}}
    titles = {f"{kind}-{i}" for kind in ("crime", "music") for i in range(6)} | {"new-1", "new-2", "new-3"}
    plays = spark.createDataFrame([(u, c) for u, cs in played.items() for c in cs for _ in range(2)], "user_id string, content_id string")
    snapshot = spark.createDataFrame([(c,) for c in titles], "content_id string")
    lists = {}
    for r in suggestions.title_recommendations(plays, snapshot, n=4).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r["rank"], r.content_id, r.score))
    assert set(lists) == set(played)
    for user, rows in lists.items():
        found = [c for _, c, _ in rows]
        assert [rank for rank, _, _ in rows] == list(range(1, min(4, len(titles - played[user])) + 1))
        assert len(set(found)) == len(found) and set(found) <= titles - played[user]
        assert [score for *_, score in rows] == sorted((score for *_, score in rows), reverse=True)
    assert all({c for _, c, _ in lists[f"{kind}{i}"][:2]} == {f"{kind}-{k}" for k in range(6)} - played[f"{kind}{i}"]
               for kind in ("crime", "music") for i in range(40))
    assert [c for _, c, _ in lists["all"]] == ["new-1", "new-2", "new-3"]
    assert all(c.startswith("crime") for _, c, _ in lists[""])
