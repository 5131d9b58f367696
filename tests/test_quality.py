import json
import math
import statistics

import pytest
from brute import group, table
from frostline.operators import codec, quality, sketches
from frostline.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    from conftest import sf_dir

    return sf_dir(request.param)


def _canonical_ok(text):
    import re

    from brute import parse_time

    return text is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", text, re.ASCII) and parse_time(text) is not None


def decode_expected(payload):
    """The decode rule, written with Python's json module."""
    empty = (None, None, None, None, None)
    if payload is None:
        return empty
    try:
        obj = json.loads(bytes(payload).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty

    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return str(v)
        return json.dumps(v, separators=(",", ":"))

    v = obj.get("value")
    value = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return (text(obj.get("reading_id")), text(obj.get("sensor_id")), text(obj.get("timestamp")), value, text(obj.get("unit")))


def problem_expected(payload):
    if payload is None:
        return "null_payload"
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object"
    return None if isinstance(obj, dict) else "not_json_object"


# Made-up payloads for the test, including deliberately broken ones.
ODD_PAYLOADS = [
    b'{"reading_id":"a","value":1,"unit":"\xc2\xb0C","x":1}', b'{"reading_id":"a","value":"oops","unit":"u"}',
    b'{"reading_id":"a","value":"1.5"}', b'{"reading_id":7,"value":NaN}', b'{"READING_ID":"a","value":2}',
    b"{bad", b'{"reading_id":"a","value":2', b'[{"reading_id":"a"}]', b"", None, b"null",
    b'{"unit":"\\u00b0C"}', b'{"reading_id":"a\xff","value":3}', b'{"reading_id":"x"} junk',
    b'{"value":"NaN"}', b'  {"reading_id":"sp"}  ', b'{"x":{"y":[1,{"z":NaN}]}}', b"[]", b"true",
    b'{"reading_id":"a","reading_id":"b"}', b'{"sensor_id":null,"value":-0.5e1}',
    b"{'reading_id':'a'}", b'\xef\xbb\xbf{"reading_id":"bom"}', b"   ", b'{"value":true}',
]


def test_decode_and_problem_on_odd_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ODD_PAYLOADS)], "i int, value binary")
    decoded = codec.decode_messages(df.orderBy("i")).collect()
    for payload, row in zip(ODD_PAYLOADS, decoded):
        assert tuple(row) == pytest.approx(decode_expected(payload), nan_ok=True), payload
    problems = {r.offset: r.reason for r in quality.payload_quarantine(
        df.selectExpr("0 AS partition", "CAST(i AS BIGINT) AS offset", "value")).collect()}
    for i, payload in enumerate(ODD_PAYLOADS):
        assert problems.get(i) == problem_expected(payload), payload


def _temperature_values(data):
    temp = group([s for s in table(data, "sensors") if s["sensor_type"] == "temperature"], lambda s: s["sensor_id"])
    out = {}
    for r in table(data, "readings"):
        for s in temp.get(r["sensor_id"], []):
            out.setdefault(s["location"], []).append(r["value"])
    return out


def test_heavy_hitters_with_few_counters_stay_within_error(spark):
    # A hot id among many rare ones, spread over several partitions.
    rows = [("hot",)] * 3000 + [(f"s{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "sensor_id string").repartition(5)
    got = {r.sensor_id: r.est_count for r in sketches.heavy_hitter_sensors(df, share=0.05).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 10000 / 80 <= got["hot"] <= 3000


def _clip(vals, k=3.0):
    passes = 0
    while True:
        m = statistics.fmean(vals)
        s = statistics.pstdev(vals)
        kept = [v for v in vals if abs(v - m) <= k * s]
        if len(kept) == len(vals):
            return m, s, len(vals), passes
        vals, passes = kept, passes + 1
