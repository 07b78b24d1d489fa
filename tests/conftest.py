import datetime as dt
import json
import os

import pytest

from reelflow.config import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


RECORD_SCHEMA = "offset bigint, partition int, key string, value string, record_ts timestamp"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)

BASE_EVENT = {
    "event_id": "ev-00000001", "event_type": "PLAY", "user_id": "u-0001", "content_id": "c-0001",
    "device": "WEB", "region": "APAC", "position_seconds": 0, "bitrate_kbps": 3000,
    "timestamp": "2026-03-02T12:00:30.000Z",
}


def event(**changes):
    """A base playback event with some fields changed; ``None`` values drop the field
    unless ``keep_null`` lists it."""
    keep_null = changes.pop("keep_null", ())
    payload = dict(BASE_EVENT)
    for name, value in changes.items():
        if value is None and name not in keep_null:
            payload.pop(name, None)
        else:
            payload[name] = value
    return payload


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"


def records(spark, values, start=T0, step_ms=1000, key="u-0001"):
    """Raw records from payloads (dicts are JSON-encoded, strings kept as is)."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v) if isinstance(v, dict) else v
        rows.append((i + 1, 0, key, text, start + dt.timedelta(milliseconds=step_ms * i)))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def timed_records(spark, items):
    """Raw records from (payload, record time) pairs, in arrival order."""
    rows = []
    for i, (v, t) in enumerate(items):
        text = json.dumps(v) if isinstance(v, dict) else v
        rows.append((i + 1, 0, "u", text, t))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
