"""Plan shape: filters reach the scans, scans read only needed columns, no Python per row."""

from frostline.jobs import analytics


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_plan_prunes_pushes_and_preaggregates(spark, sf001, capsys):
    plan = _plan(analytics.max_temperature_by_location(spark, sf001), capsys)
    assert "EqualTo(sensor_type,temperature)" in plan
    assert "ReadSchema: struct<sensor_id:string,value:double>" in plan
    assert "partial_max(value" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hourly_plan_preaggregates_per_sensor_hour(spark, sf001, capsys):
    plan = _plan(analytics.hourly_max_temperature_by_location(spark, sf001), capsys)
    assert "ReadSchema: struct<sensor_id:string,timestamp:string,value:double>" in plan
    assert plan.count("partial_max") >= 2
