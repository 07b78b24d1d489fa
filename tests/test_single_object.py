"""Payloads must be exactly one JSON object. All texts are made up for the tests."""

import pytest
from pyspark.errors import PySparkException

from conftest import T0
from reelflow.functions.json_fields import decode_json
from reelflow.operators.catalog import decode_catalog
from reelflow.operators.replay import dump_scan


@pytest.mark.parametrize("text, readable", [
    ('{"id": "a", "n": 1}', True),
    (' \n{"id": "a"}\t', True),
    ("{}", True),
    ('{"id": "a"}{"id": "b"}', False),
    ('{"id": "a"},{"id": "b"}', False),
    ('{"id": "a"} junk }', False),
    ('{"id": "a"', False),
    ("{'id': 'a'}", False),
    ('{"id": "a"}],"x":[{}', False), ('{"id": "a"} ] , "x" : [ {}', False), ('{"id": "a"}],"end":1,"v":[{"id": "b"}', False),
    ('{"id": "a"}],"end":1}', False), ('{"id": "a", "more": [{"n": 1}]}', True), ('{"more": [{}, {} ]}', True),
    ("[1]", False), ("5", False), ("null", False), ("", False), ("  ", False), (None, False),
    ('{"n": "000000000000000000000000012"}', True),
    ('{"n": "12\\n"}', False),
    ('{"n": "99999999999999999999999999"}', False),
])
def test_exactly_one_object(spark, text, readable):
    row = decode_json(spark.createDataFrame([(text,)], "value string"), "value", ["id"], ["n"]).first()
    assert row.readable is readable
    if text and "0012" in text:
        assert row.n == 12


@pytest.mark.parametrize("value", ['{"title": "a"}{"title": "b"}', '{"title": true}', '{"duration_seconds": ""}', ""])
def test_malformed_catalog_values_fail(spark, value):
    records = spark.createDataFrame([(1, 0, "c-1", value, T0)],
                                    "offset bigint, partition int, key string, value string, record_ts timestamp")
    with pytest.raises(PySparkException):
        decode_catalog(records).collect()


def test_two_objects_on_a_dump_line_fail(spark):
    lines = spark.createDataFrame([("0042.jsonl", 1, '{"key": "a", "value": "x"}{"key": "b"}')],
                                  "file_name string, line_no bigint, line string")
    with pytest.raises(PySparkException):
        dump_scan(lines).collect()


NUMBERS = ["1.50", "1e3", "-0.0", "10", "123456789012345678901234567890123456789012345", "0.10"]


@pytest.mark.parametrize("number", NUMBERS)
def test_numbers_in_text_fields_keep_their_digits(spark, number):
    text = f'{{"other": {{"id": 77.0}}, "id" : {number}, "n": 1}}'
    row = decode_json(spark.createDataFrame([(text,)], "value string"), "value", ["id"], ["n"]).first()
    assert (row.readable, row.id, row.n) == (True, number, 1)
    lines = spark.createDataFrame([("a.jsonl", 1, f'{{"key": {number}, "value": {number}, "ts_ms": 5}}')],
                                  "file_name string, line_no bigint, line string")
    assert dump_scan(lines).select("key", "value", "ts_ms").first() == (number, number, 5)
