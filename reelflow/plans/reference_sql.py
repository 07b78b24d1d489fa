"""DuckDB SQL that states what the main queries return.

Each entry of ``ORACLES`` is a self-contained query over the tables
``playback_records``, ``catalog_records``, ``dump_lines`` and
``view_requests`` registered as views (session time zone UTC). It is
written independently of the Spark implementation - single-node window
functions where the Spark jobs use bucketed, skew-safe plans - so that the
tests can compare the two. Queries with parameters use the defaults of
``reelflow.plans.queries``.
"""

from __future__ import annotations

# --- decoding of event payloads ---------------------------------------------

_STRING_FIELDS = ("event_id", "event_type", "user_id", "content_id", "device", "region", "timestamp")
_INT_FIELDS = ("position_seconds", "bitrate_kbps")


def _string_field(f: str) -> str:
    t = f"json_type(j, '$.{f}')"
    return (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL ELSE json_extract_string(j, '$.{f}') END AS _v_{f},\n"
            f"  coalesce({t} IN ('OBJECT', 'ARRAY'), false) AS _e_{f}")


def _int_field(f: str) -> str:
    t = f"json_type(j, '$.{f}')"
    s = f"json_extract_string(j, '$.{f}')"
    num = (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN try_cast({s} AS HUGEINT)\n"
           f"    WHEN {t} = 'DOUBLE' THEN try_cast(trunc(try_cast({s} AS DOUBLE)) AS HUGEINT)\n"
           f"    WHEN {t} = 'VARCHAR' AND regexp_full_match(trim({s}), '[+-]?[0-9]+') "
           f"THEN try_cast(trim({s}) AS HUGEINT) END")
    is_null = f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND trim({s}) = ''))"
    in_range = f"coalesce(({num}) BETWEEN -2147483648 AND 2147483647, false)"
    return (f"CASE WHEN NOT {is_null} AND {in_range} THEN CAST(({num}) AS INTEGER) END AS _v_{f},\n"
            f"  (NOT {is_null} AND NOT {in_range}) AS _e_{f}")


_FIELDS = _STRING_FIELDS + _INT_FIELDS
_DECODED = (
    "parsed AS (\n"
    "  SELECT \"offset\", key, value, record_ts,\n"
    "    CASE WHEN coalesce(json_valid(value), false) THEN\n"
    "      CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j\n"
    "  FROM playback_records),\n"
    "typed AS (\n"
    "  SELECT \"offset\", key, value, record_ts, j,\n  "
    + ",\n  ".join([_string_field(f) for f in _STRING_FIELDS] + [_int_field(f) for f in _INT_FIELDS])
    + "\n  FROM parsed),\n"
    "decoded AS (\n"
    "  SELECT \"offset\", key, value, record_ts,\n"
    "    (j IS NOT NULL AND NOT (" + " OR ".join(f"_e_{f}" for f in _FIELDS) + ")) AS readable,\n    "
    + ",\n    ".join(f"CASE WHEN j IS NOT NULL AND NOT (" + " OR ".join(f"_e_{g}" for g in _FIELDS)
                      + f") THEN _v_{f} END AS {f}" for f in _FIELDS)
    + "\n  FROM typed)"
)

_INSTANT_RE = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
               r"(\.[0-9]{1,9})?([Zz]|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))")
_EVENT_TS = (f"CASE WHEN regexp_full_match(timestamp, '{_INSTANT_RE}') THEN "
             r"try_cast(regexp_replace(upper(timestamp), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) END")

_FLAGGED = (
    _DECODED + ",\n"
    "flagged AS (\n"
    "  SELECT *,\n"
    f"    CASE WHEN readable THEN {_EVENT_TS} END AS event_time,\n"
    "    CASE WHEN readable THEN event_id IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL\n"
    "         AND content_id IS NOT NULL AND timestamp IS NOT NULL END AS required,\n"
    "    CASE WHEN readable THEN coalesce(position_seconds >= 0, false) END AS bounds,\n"
    f"    CASE WHEN readable THEN ({_EVENT_TS}) IS NOT NULL END AS instant,\n"
    "    CASE WHEN readable THEN coalesce(event_type IN ('PLAY', 'PAUSE', 'HEARTBEAT', 'BUFFERING', 'STOP'), false)\n"
    "         AND coalesce(device IN ('TV', 'MOBILE', 'WEB', 'CONSOLE'), false)\n"
    "         AND coalesce(region IN ('EU-FR', 'EU-DE', 'EU-ES', 'US-EAST', 'US-WEST', 'APAC'), false) END AS enums\n"
    "  FROM decoded),\n"
    "classified AS (\n"
    "  SELECT *,\n"
    "    CASE WHEN NOT readable THEN 'JSON illisible (tronque, vide ou mal forme)'\n"
    "         WHEN NOT required THEN 'champ requis absent ou null'\n"
    "         WHEN NOT bounds OR NOT instant THEN 'type invalide ou valeur hors bornes (position_seconds/timestamp)'\n"
    "         WHEN NOT enums THEN 'valeur enum inconnue (event_type/device/region)' END AS reason\n"
    "  FROM flagged),\n"
    "valid AS (SELECT * FROM classified WHERE reason IS NULL),\n"
    "unique_plays AS (\n"
    "  SELECT * FROM valid WHERE event_type = 'PLAY'\n"
    "  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, \"offset\") = 1)"
)

_WITH = "WITH " + _FLAGGED

# --- decoding of catalog values ----------------------------------------------

_CAT_STRING = ("content_id", "title", "type", "genre")
_CAT_INT = ("duration_seconds", "released_year")
_CATALOG = (
    "cparsed AS (\n"
    "  SELECT \"offset\", key, value, record_ts,\n"
    "    CASE WHEN coalesce(json_valid(value), false) THEN\n"
    "      CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j\n"
    "  FROM catalog_records),\n"
    "ctyped AS (\n"
    "  SELECT \"offset\", key, value, record_ts, j,\n  "
    + ",\n  ".join([_string_field(f) for f in _CAT_STRING] + [_int_field(f) for f in _CAT_INT])
    + "\n  FROM cparsed),\n"
    "catalog AS (\n"
    "  SELECT \"offset\", key, record_ts, value IS NULL AS is_deletion, value,\n    "
    + ",\n    ".join(f"CASE WHEN value IS NOT NULL THEN _v_{f} END AS {f}" for f in _CAT_STRING + _CAT_INT)
    + "\n  FROM ctyped),\n"
    "snapshot AS (\n"
    "  SELECT key AS content_id, title, type, genre, duration_seconds, released_year FROM catalog\n"
    "  QUALIFY row_number() OVER (PARTITION BY key ORDER BY record_ts DESC, \"offset\" DESC) = 1\n"
    "  AND NOT is_deletion)"
)

_HOPPING = (
    "hop AS (\n"
    "  SELECT content_id, date_trunc('minute', event_time) - to_minutes(k) AS window_start, record_ts, \"offset\"\n"
    "  FROM unique_plays, range(10) r(k)),\n"
    "hopping AS (\n"
    "  SELECT content_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS count,\n"
    "    max(record_ts) AS last_record_ts\n"
    "  FROM hop GROUP BY content_id, window_start)"
)

_TRENDING = (
    "trending AS (\n"
    "  SELECT h.content_id,\n"
    "    CASE WHEN s.content_id IS NULL THEN 'titre inconnu' ELSE s.title END AS title,\n"
    "    CASE WHEN s.content_id IS NULL THEN 'genre inconnu' ELSE s.genre END AS genre,\n"
    "    h.window_start, h.window_end, h.count\n"
    "  FROM hopping h LEFT JOIN snapshot s ON h.content_id = s.content_id)"
)

_BUFFERING = (
    "buffering AS (\n"
    "  SELECT content_id, region, date_trunc('minute', event_time) AS window_start,\n"
    "    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, count(*) AS buffering_count\n"
    "  FROM valid WHERE event_type = 'BUFFERING' GROUP BY ALL)"
)

_STREAM_PLAYS = (
    "timed_plays AS (\n"
    "  SELECT *, max(event_time) OVER (ORDER BY record_ts, \"offset\"\n"
    "    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time FROM unique_plays),\n"
    "counted_hops AS (\n"
    "  SELECT \"offset\", content_id, record_ts, stream_time,\n"
    "    date_trunc('minute', event_time) - to_minutes(k) AS window_start\n"
    "  FROM timed_plays, range(10) r(k)\n"
    "  WHERE date_trunc('minute', event_time) - to_minutes(k) + INTERVAL 10 MINUTE + INTERVAL 180 MINUTE > stream_time)"
)

_STREAM_BUFFERING = (
    "timed_buffering AS (\n"
    "  SELECT \"offset\", content_id, region, event_time, record_ts,\n"
    "    date_trunc('minute', event_time) AS window_start,\n"
    "    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,\n"
    "    max(event_time) OVER (ORDER BY record_ts, \"offset\"\n"
    "      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time\n"
    "  FROM valid WHERE event_type = 'BUFFERING'),\n"
    "accepted AS (SELECT * FROM timed_buffering WHERE window_end + INTERVAL 2 MINUTE > stream_time)"
)


def _sessions_sql(events_cte: str) -> str:
    return (
        f"gaps AS (\n"
        f"  SELECT user_id, event_id, content_id, event_time,\n"
        f"    CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE\n"
        f"         THEN 1 ELSE 0 END AS is_start\n"
        f"  FROM {events_cte} WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)),\n"
        f"numbered AS (\n"
        f"  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_time, event_id\n"
        f"    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM gaps)\n"
        f"SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,\n"
        f"  epoch_us(max(event_time)) / 1e6 - epoch_us(min(event_time)) / 1e6 AS duration_seconds,\n"
        f"  count(*) AS event_count, arg_max(content_id, (event_time, event_id)) AS last_content_id\n"
        f"FROM numbered GROUP BY user_id, sid"
    )


_FIRST_EVENTS = (
    "first_events AS (\n"
    "  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_ts, \"offset\") = 1)"
)

_DUMP = (
    "dlines AS (\n"
    "  SELECT file_name, line_no,\n"
    "    regexp_replace(line, '^[\\s\\x1c-\\x1f\\x85\\xa0]+|[\\s\\x1c-\\x1f\\x85\\xa0]+$', '', 'g') AS t\n"
    "  FROM dump_lines WHERE suffix(file_name, '.jsonl')),\n"
    "scanned AS (\n"
    "  SELECT left(file_name, length(file_name) - 6) AS topic, file_name, line_no,\n"
    "    CASE WHEN json_type(t, '$.key') IS NULL OR json_type(t, '$.key') = 'NULL' THEN ''\n"
    "         ELSE json_extract_string(t, '$.key') END AS key,\n"
    "    CASE WHEN json_type(t, '$.value') IS NULL THEN '' WHEN json_type(t, '$.value') = 'NULL' THEN NULL\n"
    "         ELSE json_extract_string(t, '$.value') END AS value,\n"
    "    CASE WHEN json_type(t, '$.ts_ms') IS NULL OR json_type(t, '$.ts_ms') = 'NULL' THEN 0\n"
    "         ELSE CAST(trunc(CAST(json_extract_string(t, '$.ts_ms') AS DOUBLE)) AS BIGINT) END AS ts_ms\n"
    "  FROM dlines WHERE t <> '')"
)

VALID_COLUMNS = ("\"offset\", key, event_id, event_type, user_id, content_id, device, region, position_seconds, "
                 "bitrate_kbps, event_time, record_ts")

ORACLES: dict[str, str] = {
    "decode_events": _WITH + "\nSELECT \"offset\", readable, event_id, event_type, user_id, content_id, device, region,"
                             " position_seconds, bitrate_kbps, timestamp FROM classified",
    "validation_flags": _WITH + "\nSELECT \"offset\", readable, required, bounds, instant, enums FROM classified",
    "classified_events": _WITH + "\nSELECT \"offset\", key, event_id, event_type, user_id, content_id, device, region,"
                                 " position_seconds, bitrate_kbps, timestamp, event_time, record_ts, reason"
                                 " FROM classified",
    "valid_events": _WITH + f"\nSELECT {VALID_COLUMNS} FROM valid",
    "dead_letters": _WITH + "\nSELECT \"offset\", key, reason, value AS raw FROM classified WHERE reason IS NOT NULL",
    "rejection_report": _WITH + "\nSELECT reason, count(*) AS records, count(*) / sum(count(*)) OVER () AS share"
                                " FROM classified GROUP BY reason",
    "rejection_rate_by_hour": _WITH + "\nSELECT date_trunc('hour', record_ts) AS hour_start, count(*) AS records,"
                                      " count(reason) AS rejected, count(reason) / count(*) AS share"
                                      " FROM classified GROUP BY 1",
    "unique_plays": _WITH + "\nSELECT \"offset\", key, event_id, user_id, content_id, device, region,"
                            " position_seconds, bitrate_kbps, event_time, record_ts FROM unique_plays",
    "views_by_content": _WITH + "\nSELECT content_id, count(*) AS count FROM unique_plays GROUP BY content_id",
    "views_changelog": _WITH + "\nSELECT \"offset\", content_id, row_number() OVER (PARTITION BY content_id"
                               " ORDER BY record_ts, \"offset\") AS count FROM unique_plays",
    "views_as_of": _WITH + "\nSELECT content_id, count(*) AS count FROM unique_plays"
                           " WHERE record_ts <= TIMESTAMPTZ '2026-03-03 12:00:00+00' GROUP BY content_id",
    "views_lookup": _WITH + ",\nviews AS (SELECT content_id, count(*) AS count FROM unique_plays GROUP BY 1)\n"
                            "SELECT r.request_id, r.content_id, v.count IS NOT NULL AS found, v.count"
                            " FROM view_requests r LEFT JOIN views v ON r.content_id = v.content_id"
                            " AND r.content_id <> ''",
    "views_lookup_at_request_time": _WITH + ",\nanswers AS (\n"
        "  SELECT r.request_id, count(u.event_id) AS n FROM view_requests r LEFT JOIN unique_plays u\n"
        "  ON u.content_id = r.content_id AND r.content_id <> '' AND u.record_ts <= r.requested_at\n"
        "  GROUP BY r.request_id)\n"
        "SELECT r.request_id, r.content_id, a.n > 0 AS found, CASE WHEN a.n > 0 THEN a.n END AS count\n"
        "FROM view_requests r JOIN answers a USING (request_id)",
    "hopping_views": _WITH + ",\n" + _HOPPING + "\nSELECT content_id, window_start, window_end, count FROM hopping",
    "catalog_snapshot": "WITH " + _CATALOG + "\nSELECT * FROM snapshot",
    "decode_catalog": "WITH " + _CATALOG + "\nSELECT \"offset\", key, record_ts, is_deletion, content_id, title, type,"
                                            " genre, duration_seconds, released_year FROM catalog",
    "catalog_snapshot_as_of": "WITH " + _CATALOG.replace(
        "FROM ctyped),", "FROM ctyped WHERE record_ts <= TIMESTAMPTZ '2026-03-03 12:00:00+00'),") +
        "\nSELECT * FROM snapshot",
    "catalog_history": "WITH " + _CATALOG + ",\nruns AS (\n"
        "  SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn FROM catalog\n"
        "  WINDOW w AS (PARTITION BY key ORDER BY record_ts, \"offset\")),\n"
        "starts AS (SELECT * FROM runs WHERE rn = 1 OR value IS DISTINCT FROM prev)\n"
        "SELECT \"offset\" AS first_offset, key AS content_id, record_ts AS valid_from,\n"
        "  lead(record_ts) OVER (PARTITION BY key ORDER BY record_ts, \"offset\") AS valid_to, is_deletion AS is_deleted,\n"
        "  title, type, genre, duration_seconds, released_year FROM starts",
    "trending": _WITH + ",\n" + _CATALOG + ",\n" + _HOPPING + ",\n" + _TRENDING + "\nSELECT * FROM trending",
    "trending_on_record_time": _WITH + ",\n" + _CATALOG + ",\n" + _HOPPING.replace(
        "date_trunc('minute', event_time)", "date_trunc('minute', record_ts)") + ",\n" + _TRENDING +
        "\nSELECT * FROM trending",
    "top_by_genre": _WITH + ",\n" + _CATALOG + ",\n" + _HOPPING + ",\n" + _TRENDING + "\n"
        "SELECT genre, window_start, window_end, rank, content_id, title, count FROM (\n"
        "  SELECT *, CAST(row_number() OVER (PARTITION BY genre, window_start ORDER BY count DESC,"
        " content_id) AS INTEGER) AS rank FROM trending) WHERE rank <= 10",
    "views_by_genre": _WITH + ",\n" + _CATALOG + ",\n"
        "g AS (SELECT u.content_id, CASE WHEN s.content_id IS NULL THEN 'genre inconnu' ELSE s.genre END AS genre\n"
        "  FROM unique_plays u LEFT JOIN snapshot s ON u.content_id = s.content_id)\n"
        "SELECT genre, count(*) AS plays, count(DISTINCT content_id) AS contents FROM g GROUP BY genre",
    "orphan_content_ids": _WITH + ",\n" + _CATALOG + "\n"
        "SELECT v.content_id, count(*) AS valid_events,\n"
        "  (SELECT count(*) FROM unique_plays u WHERE u.content_id = v.content_id) AS plays,\n"
        "  EXISTS (SELECT 1 FROM catalog_records c WHERE c.key = v.content_id AND c.value IS NOT NULL) AS ever_listed\n"
        "FROM valid v WHERE v.content_id NOT IN (SELECT content_id FROM snapshot) GROUP BY v.content_id",
    "buffering_per_minute": _WITH + ",\n" + _BUFFERING + "\nSELECT * FROM buffering",
    "storm_alerts": _WITH + ",\n" + _BUFFERING + "\nSELECT * FROM buffering WHERE buffering_count >= 30",
    "storm_alerts_on_record_time": _WITH + ",\n" + _BUFFERING.replace("event_time", "record_ts") +
        "\nSELECT * FROM buffering WHERE buffering_count >= 30",
    "storm_alerts_dedup": _WITH + ",\n" + _BUFFERING.replace(
        "FROM valid WHERE event_type = 'BUFFERING'",
        "FROM (SELECT * FROM valid WHERE event_type = 'BUFFERING' QUALIFY row_number() OVER"
        " (PARTITION BY event_id ORDER BY record_ts, \"offset\") = 1) b") +
        "\nSELECT * FROM buffering WHERE buffering_count >= 30",
    "storm_episodes": _WITH + ",\n" + _BUFFERING + ",\n"
        "a AS (SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY content_id, region"
        " ORDER BY window_start)) AS island FROM buffering WHERE buffering_count >= 30)\n"
        "SELECT content_id, region, min(window_start) AS episode_start, max(window_end) AS episode_end,\n"
        "  CAST(count(*) AS INTEGER) AS minutes, max(buffering_count) AS peak_count,"
        " sum(buffering_count) AS total_buffering FROM a GROUP BY content_id, region, island",
    "sessions": _WITH + ",\n" + _FIRST_EVENTS + ",\n" + _sessions_sql("first_events"),
    "viewing_sessions_stream": _WITH + ",\n" + _FIRST_EVENTS + ",\n"
        "kept AS (SELECT * FROM (SELECT *, max(event_time) OVER (ORDER BY record_ts, \"offset\" ROWS BETWEEN"
        " UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time FROM first_events)"
        " WHERE event_time >= stream_time - INTERVAL 180 MINUTE),\n" + _sessions_sql("kept"),
    "late_events": _WITH + "\nSELECT \"offset\", event_id, event_type, user_id, content_id, event_time, record_ts,"
        " (epoch_us(record_ts) - epoch_us(event_time)) / 1e6 AS lateness_seconds FROM valid"
        " WHERE epoch_us(record_ts) - epoch_us(event_time) >= 1800000000",
    "lateness_profile": _WITH + "\nSELECT CAST(floor((epoch_us(record_ts) - epoch_us(event_time)) / 60000000.0)"
        " AS BIGINT) AS lateness_minutes, count(*) AS events, count(*) FILTER (WHERE event_type = 'PLAY') AS plays"
        " FROM valid GROUP BY 1",
    "duplicate_event_report": _WITH + "\nSELECT event_id, count(*) AS copies, min(record_ts) AS first_record_ts,"
        " max(record_ts) AS last_record_ts, count(DISTINCT value) = 1 AS identical,"
        " arg_min(event_type, (record_ts, \"offset\")) AS event_type FROM valid GROUP BY event_id"
        " HAVING count(*) >= 2",
    "event_id_conflicts": _WITH + ",\nv AS (SELECT event_id, event_type, user_id, content_id, device, region,"
        " position_seconds, bitrate_kbps, event_time, count(*) AS n FROM valid GROUP BY ALL)\n"
        "SELECT event_id, sum(n) AS records, count(*) AS variants, list_sort(list_distinct(list(event_type)))"
        " AS types FROM v GROUP BY event_id HAVING count(*) >= 2",
    "dropped_duplicate_plays": _WITH + ",\nranked AS (SELECT *, first_value(\"offset\") OVER w AS kept_offset,"
        " first_value(value) OVER w AS kept_value FROM valid WHERE event_type = 'PLAY'"
        " WINDOW w AS (PARTITION BY event_id ORDER BY record_ts, \"offset\"))\n"
        "SELECT \"offset\", event_id, content_id, record_ts, kept_offset, value IS NOT DISTINCT FROM kept_value"
        " AS same_payload FROM ranked WHERE \"offset\" <> kept_offset",
    "grace_dropped_plays": _WITH + ",\n" + _STREAM_PLAYS + "\n"
        "SELECT t.\"offset\", t.event_id, t.content_id, t.event_time, t.record_ts, t.stream_time,\n"
        "  CAST((SELECT count(*) FROM counted_hops c WHERE c.\"offset\" = t.\"offset\") AS INTEGER)"
        " AS windows_counted\n"
        "FROM timed_plays t WHERE (SELECT count(*) FROM counted_hops c WHERE c.\"offset\" = t.\"offset\") < 10",
    "trending_updates": _WITH + ",\n" + _STREAM_PLAYS + "\n"
        "SELECT \"offset\", content_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,\n"
        "  row_number() OVER (PARTITION BY content_id, window_start ORDER BY record_ts, \"offset\") AS count\n"
        "FROM counted_hops",
    "trending_stream": _WITH + ",\n" + _STREAM_PLAYS + ",\n" + _CATALOG + ",\n"
        "final AS (SELECT content_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,\n"
        "  count(*) AS count, max(record_ts) AS last_ts FROM counted_hops GROUP BY content_id, window_start),\n"
        "state AS (SELECT f.content_id, f.window_start, c.is_deletion, c.title, c.genre,\n"
        "  row_number() OVER (PARTITION BY f.content_id, f.window_start ORDER BY c.record_ts DESC,"
        " c.\"offset\" DESC) AS rn\n"
        "  FROM final f JOIN catalog c ON c.key = f.content_id AND c.record_ts <= f.last_ts)\n"
        "SELECT f.content_id,\n"
        "  CASE WHEN coalesce(NOT s.is_deletion, false) THEN s.title ELSE 'titre inconnu' END AS title,\n"
        "  CASE WHEN coalesce(NOT s.is_deletion, false) THEN s.genre ELSE 'genre inconnu' END AS genre,\n"
        "  f.window_start, f.window_end, f.count\n"
        "FROM final f LEFT JOIN state s ON s.content_id = f.content_id AND s.window_start = f.window_start"
        " AND s.rn = 1",
    "storm_alert_stream": _WITH + ",\n" + _STREAM_BUFFERING + "\n"
        "SELECT content_id, region, window_start, window_end, count(*) AS buffering_count FROM accepted"
        " GROUP BY ALL HAVING count(*) >= 30",
    "storm_alert_updates": _WITH + ",\n" + _STREAM_BUFFERING + "\n"
        "SELECT * FROM (SELECT \"offset\", content_id, region, window_start, window_end,\n"
        "  row_number() OVER (PARTITION BY content_id, region, window_start ORDER BY record_ts, \"offset\")"
        " AS buffering_count FROM accepted) WHERE buffering_count >= 30",
    "grace_dropped_buffering": _WITH + ",\n" + _STREAM_BUFFERING + "\n"
        "SELECT \"offset\", content_id, region, event_time, record_ts, window_start, stream_time"
        " FROM timed_buffering WHERE NOT (window_end + INTERVAL 2 MINUTE > stream_time)",
    "final_storm_alerts": _WITH + ",\n" + _STREAM_BUFFERING + "\n"
        "SELECT content_id, region, window_start, window_end, count(*) AS buffering_count FROM accepted\n"
        "GROUP BY ALL HAVING count(*) >= 30 AND window_end + INTERVAL 2 MINUTE <="
        " (SELECT max(event_time) FROM valid WHERE event_type = 'BUFFERING')",
    "dump_scan": "WITH " + _DUMP + "\nSELECT * FROM scanned",
    "topic_counts": "WITH " + _DUMP + "\nSELECT topic, count(*) AS messages FROM scanned GROUP BY ROLLUP (topic)",
    "dump_merge": "WITH " + _DUMP + "\nSELECT row_number() OVER (ORDER BY ts_ms, topic, line_no) - 1 AS seq,"
        " topic, key, value, ts_ms, make_timestamp(ts_ms * 1000) AS record_ts FROM scanned",
}
ORACLES["buffering_rate_by_device"] = (
    _WITH + "\nSELECT device, date_trunc('hour', event_time) AS hour_start, count(*) AS events,"
    " count(*) FILTER (WHERE event_type = 'BUFFERING') AS buffering,"
    " count(*) FILTER (WHERE event_type = 'BUFFERING') / count(*) AS share FROM valid GROUP BY 1, 2")
ORACLES["session_length_profile"] = (
    ORACLES["sessions"].replace("\nSELECT user_id, min(event_time) AS session_start",
                                ",\nsess AS (SELECT user_id, min(event_time) AS session_start")
    + ")\nSELECT CAST(floor(duration_seconds / 300.0) * 5 AS INTEGER) AS duration_minutes, count(*) AS sessions,"
      " sum(event_count) AS events, count(DISTINCT user_id) AS users FROM sess GROUP BY 1")
ORACLES["raw_event_scan"] = ("SELECT 'playback.events' AS topic, \"partition\", \"offset\", key, value, record_ts"
                             " FROM playback_records")
ORACLES["dead_letter_messages"] = (
    _WITH + "\nSELECT \"offset\", key AS message_key, json_object('reason', reason, 'raw', value)::VARCHAR AS value"
    " FROM classified WHERE reason IS NOT NULL")
ORACLES["views_messages"] = (
    _WITH + "\nSELECT content_id AS message_key, json_object('contentId', content_id, 'count', count(*))::VARCHAR"
    " AS value FROM unique_plays GROUP BY content_id")
_INSTANT_TEXT = "strftime({0}, '%Y-%m-%dT%H:%M:%SZ')"
ORACLES["trending_messages"] = (
    _WITH + ",\n" + _CATALOG + ",\n" + _HOPPING + ",\n" + _TRENDING +
    "\nSELECT content_id AS message_key, window_start, json_object('contentId', content_id, 'title', title,"
    " 'genre', genre, 'windowStart', " + _INSTANT_TEXT.format("window_start") + ", 'windowEnd', "
    + _INSTANT_TEXT.format("window_end") + ", 'count', count)::VARCHAR AS value FROM trending")
ORACLES["alert_messages"] = (
    _WITH + ",\n" + _BUFFERING + "\nSELECT content_id || '|' || region AS message_key, window_start,"
    " json_object('contentId', content_id, 'region', region, 'windowStart', " + _INSTANT_TEXT.format("window_start")
    + ", 'windowEnd', " + _INSTANT_TEXT.format("window_end") + ", 'bufferingCount', buffering_count)::VARCHAR"
    " AS value FROM buffering WHERE buffering_count >= 30")
ORACLES["trending_as_of_catalog"] = ORACLES["trending_stream"].replace(
    _STREAM_PLAYS, _STREAM_PLAYS.replace(
        "\n  WHERE date_trunc('minute', event_time) - to_minutes(k) + INTERVAL 10 MINUTE + INTERVAL 180 MINUTE"
        " > stream_time", ""))
ORACLES["views_counter_stream"] = ORACLES["views_by_content"]
ORACLES["event_ingest_dlq"] = ORACLES["valid_events"]
ORACLES["catalog_upsert"] = ORACLES["catalog_snapshot"]
ORACLES["dump_replay"] = ORACLES["dump_merge"]
ORACLES["catalog_churn"] = "WITH " + _CATALOG + """,
compared AS (
  SELECT CAST(record_ts AS DATE) AS day, is_deletion, title,
    lag(is_deletion) OVER w AS was_deletion, lag(title) OVER w AS old_title,
    coalesce(count(*) FILTER (WHERE NOT is_deletion) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS listed
  FROM catalog WINDOW w AS (PARTITION BY key ORDER BY record_ts, "offset"))
SELECT day, count(*) FILTER (WHERE NOT is_deletion AND listed = 0) AS added,
  count(*) FILTER (WHERE is_deletion AND NOT was_deletion) AS deleted,
  count(*) FILTER (WHERE NOT is_deletion AND was_deletion AND listed > 0) AS readded,
  count(*) FILTER (WHERE NOT is_deletion AND NOT was_deletion AND title IS DISTINCT FROM old_title) AS retitled
FROM compared GROUP BY day"""
ORACLES["co_watched_titles"] = _WITH + """,
played AS (SELECT DISTINCT user_id, content_id FROM unique_plays),
pairs AS (
  SELECT a.content_id, b.content_id AS other_content_id, count(*) AS shared_viewers
  FROM played a JOIN played b ON a.user_id = b.user_id AND a.content_id <> b.content_id GROUP BY ALL)
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY shared_viewers DESC, other_content_id) AS rank,
  other_content_id, shared_viewers FROM pairs QUALIFY rank <= 10"""
ORACLES["concurrent_viewers"] = _WITH + """
SELECT date_trunc('minute', event_time) AS minute, region, count(DISTINCT user_id) AS viewers FROM valid GROUP BY 1, 2
UNION ALL
SELECT date_trunc('minute', event_time), NULL, count(DISTINCT user_id) FROM valid GROUP BY 1"""
ORACLES["audience_retention"] = _WITH + ",\n" + _CATALOG + """,
furthest AS (SELECT content_id, user_id, max(position_seconds) AS point FROM valid GROUP BY ALL),
steps AS (
  SELECT f.content_id, CAST(p * 10 AS INTEGER) AS percent,
    count(*) FILTER (WHERE CAST(point AS BIGINT) * 100 >= p * 10 * CAST(duration_seconds AS BIGINT)) AS viewers, count(*) AS everyone
  FROM furthest f JOIN snapshot s ON f.content_id = s.content_id AND duration_seconds > 0, range(11) r(p) GROUP BY 1, 2)
SELECT content_id, percent, viewers, viewers / everyone AS share FROM steps"""
ORACLES["storm_impact"] = _WITH + ",\n" + _BUFFERING + """,
storms AS (
  SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY content_id, region ORDER BY window_start)) AS island
  FROM buffering WHERE buffering_count >= 30),
episodes AS (
  SELECT content_id, region, min(window_start) AS episode_start, max(window_end) AS episode_end
  FROM storms GROUP BY content_id, region, island),
seen AS (
  SELECT e.*, v.user_id, bool_or(v.event_type = 'BUFFERING') AS affected
  FROM episodes e JOIN valid v ON v.content_id = e.content_id AND v.region = e.region
    AND v.event_time >= episode_start AND v.event_time < episode_end GROUP BY ALL),
stayed AS (
  SELECT DISTINCT s.content_id, s.region, s.episode_start, s.user_id
  FROM seen s JOIN valid v ON v.content_id = s.content_id AND v.user_id = s.user_id
    AND v.event_time >= episode_end AND v.event_time <= episode_end + INTERVAL 30 MINUTE)
SELECT s.content_id, s.region, s.episode_start, s.episode_end, count(*) AS viewers,
  count(*) FILTER (WHERE affected) AS affected_viewers,
  count(*) FILTER (WHERE affected AND t.user_id IS NULL) AS left_viewers
FROM seen s LEFT JOIN stayed t ON t.content_id = s.content_id AND t.region = s.region
  AND t.episode_start = s.episode_start AND t.user_id = s.user_id
GROUP BY 1, 2, 3, 4"""
ORACLES["daily_title_report"] = _WITH + ",\n" + _CATALOG + """,
counted AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_type, event_id ORDER BY record_ts, "offset") = 1),
days AS (
  SELECT CAST(event_time AS DATE) AS day, content_id, count(*) FILTER (WHERE event_type = 'PLAY') AS plays,
    count(DISTINCT user_id) AS viewers, 30 * count(*) FILTER (WHERE event_type = 'HEARTBEAT') AS watch_seconds,
    count(*) FILTER (WHERE event_type = 'BUFFERING') AS buffering
  FROM counted GROUP BY 1, 2)
SELECT day, d.content_id, CASE WHEN s.content_id IS NULL THEN 'titre inconnu' ELSE s.title END AS title,
  CASE WHEN s.content_id IS NULL THEN 'genre inconnu' ELSE s.genre END AS genre, plays, viewers, watch_seconds, buffering
FROM days d LEFT JOIN snapshot s ON d.content_id = s.content_id"""
_KNOWN_AGAIN = r"translate(regexp_replace({0}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
ORACLES["dead_letter_recovery"] = _WITH + f""",
corrected AS (
  SELECT * REPLACE ({", ".join(f"{_KNOWN_AGAIN.format(c)} AS {c}" for c in ("event_type", "device", "region"))})
  FROM classified WHERE reason = 'valeur enum inconnue (event_type/device/region)'),
recovered AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, event_type ORDER BY record_ts, "offset") AS copy FROM corrected
  WHERE event_type IN ('PLAY', 'PAUSE', 'HEARTBEAT', 'BUFFERING', 'STOP') AND device IN ('TV', 'MOBILE', 'WEB', 'CONSOLE')
    AND region IN ('EU-FR', 'EU-DE', 'EU-ES', 'US-EAST', 'US-WEST', 'APAC'))
SELECT {VALID_COLUMNS}, event_type = 'PLAY' AND copy = 1 AND event_id NOT IN (SELECT event_id FROM unique_plays) AS new_view
FROM recovered"""
ORACLES["shared_accounts"] = _WITH + """,
gaps AS (
  SELECT user_id, device, region, content_id, event_time,
    coalesce(event_time - lag(event_time) OVER w > INTERVAL 90 SECOND, true) AS starts
  FROM valid WINDOW w AS (PARTITION BY user_id, device, region, content_id ORDER BY event_time)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (
    PARTITION BY user_id, device, region, content_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS viewing FROM gaps),
viewings AS (
  SELECT user_id, min(event_time) AS t0, max(event_time) AS t1 FROM numbered GROUP BY user_id, device, region, content_id, viewing),
changes AS (
  SELECT user_id, t, sum(starts) AS starts, sum(ends) AS ends
  FROM (SELECT user_id, t0 AS t, 1 AS starts, 0 AS ends FROM viewings UNION ALL SELECT user_id, t1, 0, 1 FROM viewings)
  GROUP BY user_id, t),
running AS (
  SELECT user_id, t, sum(starts - ends) OVER w AS after, sum(starts - ends) OVER w + ends AS during, lead(t) OVER w AS next
  FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY t))
SELECT user_id, CAST(max(during) AS BIGINT) AS peak_streams, arg_max(t, (during, -epoch_us(t))) AS peak_at,
  coalesce(sum(epoch_us(next) - epoch_us(t)) FILTER (WHERE after >= 2), 0) / 1e6 AS shared_seconds
FROM running GROUP BY user_id HAVING max(during) >= 2"""
ORACLES["payload_field_profile"] = """
WITH objects AS (
  SELECT "offset", record_ts, CAST(value AS JSON) AS j FROM playback_records
  WHERE CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END),
fields AS (
  SELECT DISTINCT "offset", record_ts, e.key AS field,
    CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
      WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
  FROM objects, json_each(j) e)
SELECT field, type, count(*) AS records, min(record_ts) AS first_seen, max(record_ts) AS last_seen FROM fields GROUP BY field, type"""
ORACLES["continue_watching"] = _WITH + ",\n" + _CATALOG + """,
latest AS (
  SELECT user_id, content_id, position_seconds, event_time FROM valid
  QUALIFY row_number() OVER (PARTITION BY user_id, content_id ORDER BY event_time DESC, position_seconds DESC) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, l.content_id) AS rank, l.content_id, title,
  position_seconds, duration_seconds, event_time AS last_watched
FROM latest l JOIN snapshot s ON l.content_id = s.content_id
WHERE duration_seconds IS NULL OR position_seconds < duration_seconds"""
ORACLES["live_output_corrections"] = f"""
SELECT 'trending' AS output, message_key, c.window_start, p.count AS published_count, c.count AS correct_count, value
FROM ({ORACLES["trending"]}) c JOIN ({ORACLES["trending_messages"]}) m ON message_key = c.content_id AND m.window_start = c.window_start
LEFT JOIN ({ORACLES["trending_stream"]}) p ON p.content_id = c.content_id AND p.window_start = c.window_start
WHERE p.count IS DISTINCT FROM c.count
UNION ALL
SELECT 'alerts.qoe', message_key, c.window_start, p.buffering_count, c.buffering_count, value
FROM ({ORACLES["storm_alerts"]}) c
JOIN ({ORACLES["alert_messages"]}) m ON message_key = c.content_id || '|' || c.region AND m.window_start = c.window_start
LEFT JOIN ({ORACLES["storm_alert_stream"]}) p
  ON p.content_id = c.content_id AND p.region = c.region AND p.window_start = c.window_start
WHERE p.buffering_count IS DISTINCT FROM c.buffering_count"""
