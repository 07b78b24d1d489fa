"""Validation cases: every anomaly gets the right reason, valid + rejected = input."""

import pytest
from conftest import event, records

from reelflow import config
from reelflow.operators import validation

UNREADABLE = config.REASON_UNREADABLE
MISSING = config.REASON_MISSING_FIELD
BAD = config.REASON_BAD_VALUE
ENUM = config.REASON_UNKNOWN_ENUM

# Payloads below are made up for the tests; the broken ones are corrupted on purpose.
CASES = [
    (event(), None),
    (dict(event(), extra_field="x" * 3000), None),
    (event(bitrate_kbps=None), None),
    (event(bitrate_kbps=-5), None),
    (event(user_id=""), None),
    (event(timestamp="2026-03-02T09:00:30.000Z"), None),
    (event(timestamp="2026-03-02T14:00:30+02:00"), None),
    (event(timestamp="2026-03-02t12:00:30.123456789z"), None),
    (event(position_seconds="12"), None),
    (event(position_seconds=12.7), None),
    (event(position_seconds=-0.5), None),
    (event(event_id=42), None),
    (None, UNREADABLE),
    ("", UNREADABLE),
    ("   ", UNREADABLE),
    ('{"event_id": "ev-1", "event_type": "PL', UNREADABLE),
    ("502 Bad Gateway", UNREADABLE),
    ("null", UNREADABLE),
    ("[]", UNREADABLE),
    ("{'event_id': 'ev-1'}", UNREADABLE),
    ('{"event_id": "ev-1"} trailing', UNREADABLE),
    (event(position_seconds="douzaine"), UNREADABLE),
    (event(bitrate_kbps="lots"), UNREADABLE),
    (event(position_seconds=True), UNREADABLE),
    (event(position_seconds=3000000000), UNREADABLE),
    (event(position_seconds="12.5"), UNREADABLE),
    (event(user_id={"id": 1}), UNREADABLE),
    (event(content_id=["c"]), UNREADABLE),
    (event(content_id=None), MISSING),
    (event(event_type=None, keep_null=("event_type",)), MISSING),
    ({}, MISSING),
    (event(position_seconds=-1), BAD),
    (event(position_seconds=None), BAD),
    (event(position_seconds=""), BAD),
    (event(timestamp="yesterday at 3pm"), BAD),
    (event(timestamp="2026-03-02"), BAD),
    (event(timestamp="2026-03-02T12:00:30"), BAD),
    (event(timestamp="2026-02-30T12:00:30Z"), BAD),
    (event(timestamp="2026-03-02T24:00:00Z"), BAD),
    (event(event_type="PLAYY"), ENUM),
    (event(event_type="play"), ENUM),
    (event(event_type=" PLAY"), ENUM),
    (event(region="EU-FR\u200b"), ENUM),
    (event(device="SMART_TV"), ENUM),
    (event(device=None), ENUM),
    (event(region=None, keep_null=("region",)), ENUM),
    (event(content_id=None, position_seconds=-1), MISSING),
    (event(position_seconds=-1, event_type="PLAYY"), BAD),
]


@pytest.fixture(scope="module")
def classified(spark):
    return validation.classify(records(spark, [c[0] for c in CASES])).orderBy("offset").collect()


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reason(classified, index):
    assert classified[index]["reason"] == CASES[index][1], CASES[index][0]


def test_coercions(classified):
    by_offset = {r["offset"]: r for r in classified}
    assert by_offset[9]["position_seconds"] == 12
    assert by_offset[10]["position_seconds"] == 12
    assert by_offset[11]["position_seconds"] == 0
    assert by_offset[12]["event_id"] == "42"
    assert by_offset[7]["event_time"].hour == 12
    assert by_offset[8]["event_time"].microsecond == 123456


def test_every_record_on_one_side(spark):
    raw = records(spark, [c[0] for c in CASES])
    classified = validation.classify(raw)
    valid = validation.valid_events(classified)
    dead = validation.dead_letters(classified)
    assert valid.count() + dead.count() == raw.count()
    assert valid.join(dead, "offset").count() == 0


def test_dead_letter_keeps_raw_text(spark):
    text = '{"event_id": "ev-1", "event_type": "PL'  # made-up truncated payload
    dead = validation.dead_letters(validation.classify(records(spark, [text, None]))).orderBy("offset").collect()
    assert dead[0]["raw"] == text
    assert dead[1]["raw"] is None


def test_flags_are_independent(spark):
    flags = validation.validation_flags(records(spark, [event(content_id=None, position_seconds=-1), "oops"]))
    rows = flags.orderBy("offset").collect()
    assert (rows[0]["readable"], rows[0]["required"], rows[0]["bounds"], rows[0]["instant"], rows[0]["enums"]) == \
        (True, False, False, True, True)
    assert rows[1]["readable"] is False and rows[1]["required"] is None


def test_rejection_report_shares_sum_to_one(spark):
    report = validation.rejection_report(validation.classify(records(spark, [c[0] for c in CASES]))).collect()
    assert sum(r["records"] for r in report) == len(CASES)
    assert abs(sum(r["share"] for r in report) - 1.0) < 1e-9
