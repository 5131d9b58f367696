"""Property tests: codec round trips and time parsing against the plain-Python rule."""

import datetime as dt
import math

from brute import parse_time
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frostline.operators import codec
from frostline.operators.series import with_event_time

READING_DDL = "reading_id string, sensor_id string, timestamp string, value double, unit string"
text = st.one_of(st.none(), st.text(max_size=30))
values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
rows = st.lists(st.tuples(text, text, text, values, text), min_size=1, max_size=40)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_encode_then_decode_gives_the_row_back(spark, batch):
    df = spark.createDataFrame(batch, READING_DDL)
    back = codec.decode_messages(codec.encode_readings(df)).collect()
    got = sorted((tuple(r) for r in back), key=repr)
    want = sorted(batch, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


instants = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31))


def _layouts(moment: dt.datetime, offset_minutes: int) -> list[str]:
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    local = moment + dt.timedelta(minutes=offset_minutes)
    return [
        moment.strftime("%Y-%m-%dT%H:%M:%SZ"),
        moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        moment.strftime("%Y-%m-%dT%H:%M:%S.") + f"{moment.microsecond:06d}"[:3] + "Z",
        moment.strftime("%Y-%m-%d %H:%M:%S"),
        local.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{hh:02d}:{mm:02d}",
    ]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, st.integers(min_value=-23 * 60, max_value=23 * 60)), min_size=1, max_size=20),
       st.lists(st.text(max_size=25), max_size=20))
def test_time_parse_agrees_with_python_rule(spark, moments, junk):
    texts = [t for m, off in moments for t in _layouts(m, off)] + junk
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = {r.timestamp: r.event_time for r in with_event_time(df).collect()}
    for t in texts:
        assert got[t] == parse_time(t), t
