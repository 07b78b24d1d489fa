"""Every query with reference SQL returns the same rows as DuckDB does.

Runs on the smallest table folder and on the folder of odd rows (nulls,
repeated rows, repeated keys) when it is present.
"""

import os

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark

from reelflow.plans import queries as q
from reelflow.plans.reference_sql import ORACLES
from reelflow.streaming.corrections import live_output_corrections
from reelflow.streaming.watching import continue_watching

QUERIES = {
    "decode_events": q.decode_events,
    "validation_flags": q.validation_flags,
    "classified_events": q.classified_events,
    "valid_events": q.valid_events,
    "dead_letters": q.dead_letters,
    "rejection_report": q.rejection_report,
    "rejection_rate_by_hour": q.rejection_rate_by_hour,
    "unique_plays": q.unique_plays,
    "views_by_content": q.views_by_content,
    "views_changelog": q.views_changelog,
    "views_as_of": q.views_as_of,
    "views_lookup": q.views_lookup,
    "views_lookup_at_request_time": q.views_lookup_at_request_time,
    "hopping_views": q.hopping_views,
    "catalog_snapshot": q.catalog_snapshot,
    "decode_catalog": q.decode_catalog,
    "catalog_snapshot_as_of": q.catalog_snapshot_as_of,
    "catalog_history": q.catalog_history,
    "trending": q.trending_rows,
    "trending_on_record_time": q.trending_on_record_time,
    "trending_as_of_catalog": q.trending_as_of_catalog,
    "top_by_genre": q.top_by_genre,
    "views_by_genre": q.views_by_genre,
    "orphan_content_ids": q.orphan_content_ids,
    "buffering_per_minute": q.buffering_per_minute,
    "storm_alerts": q.storm_alerts,
    "storm_alerts_on_record_time": q.storm_alerts_on_record_time,
    "storm_alerts_dedup": q.storm_alerts_dedup,
    "storm_episodes": q.storm_episodes,
    "sessions": q.viewing_sessions,
    "viewing_sessions_stream": q.viewing_sessions_stream_replay,
    "session_length_profile": q.session_length_profile,
    "buffering_rate_by_device": q.buffering_rate_by_device,
    "late_events": q.late_events,
    "lateness_profile": q.lateness_profile,
    "duplicate_event_report": q.duplicate_event_report,
    "event_id_conflicts": q.event_id_conflicts,
    "dropped_duplicate_plays": q.dropped_duplicate_plays,
    "grace_dropped_plays": q.grace_dropped_plays,
    "trending_updates": q.trending_updates,
    "trending_stream": q.trending_stream_replay,
    "storm_alert_stream": q.storm_alert_stream_replay,
    "storm_alert_updates": q.storm_alert_updates,
    "grace_dropped_buffering": q.grace_dropped_buffering,
    "final_storm_alerts": q.final_storm_alerts,
    "dump_scan": q.dump_scan,
    "topic_counts": q.topic_counts,
    "dump_merge": q.dump_merge,
    "raw_event_scan": q.raw_event_scan,
    "dead_letter_messages": q.dead_letter_messages,
    "views_messages": q.views_messages,
    "trending_messages": q.trending_messages,
    "alert_messages": q.alert_messages,
    "catalog_churn": q.catalog_churn,
    "continue_watching": continue_watching,
    "live_output_corrections": live_output_corrections,
    "shared_accounts": q.shared_accounts,
    "payload_field_profile": q.payload_field_profile,
    "co_watched_titles": q.co_watched_titles,
    "concurrent_viewers": q.concurrent_viewers,
    "audience_retention": q.audience_retention,
    "storm_impact": q.storm_impact,
    "daily_title_report": q.daily_title_report,
    "dead_letter_recovery": q.dead_letter_recovery,
}
ODD_SUBSET = ("continue_watching", "live_output_corrections", "shared_accounts", "payload_field_profile", "hopping_views", "trending_messages", "dead_letter_messages", "classified_events", "unique_plays", "views_by_content", "trending", "catalog_snapshot",
              "catalog_history", "storm_alerts", "sessions", "trending_stream", "storm_alert_updates", "dump_scan")


def _check(spark, folder, name):
    con = duck(folder)
    json_cols = ("value",) if name.endswith(("_messages", "_corrections")) else ()
    cols, got = rows_of_spark(QUERIES[name](spark, folder), json_cols)
    expected = rows_of_duck(con, ORACLES[name], cols, json_cols)
    extra, missing, n_extra, n_missing = diff(got, expected)
    assert n_extra == 0 and n_missing == 0, f"{name}: +{n_extra} {extra} -{n_missing} {missing}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_smallest_folder(spark, data_root, name):
    _check(spark, os.path.join(data_root, "sf0.001"), name)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no folder of odd rows")
    _check(spark, folder, name)


def test_every_oracle_has_a_query():
    missing = [n for n in ORACLES if n not in QUERIES and not n.endswith(("_stream", "_dlq", "_upsert", "_replay"))]
    assert missing == []
