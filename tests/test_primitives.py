import pytest
from helpers import assert_matches_sql, assert_same_rows, spark_rows

from frostline.jobs import primitives
from frostline.operators import codec
from frostline.schema import COMMENT_DIM_SENSORS, COMMENT_FACT_READINGS_BATCH, COMMENT_FACT_WAREHOUSE_TEMPERATURE
from frostline.sources import tables


@pytest.mark.parametrize(
    "job, sql",
    [
        (primitives.parquet_scan, primitives.PARQUET_SCAN_SQL),
        (primitives.sql_path_scan, primitives.PARQUET_SCAN_SQL),
        (primitives.table_scan, primitives.PARQUET_SCAN_SQL),
        (primitives.project_alias, primitives.PROJECT_ALIAS_SQL),
        (primitives.filter_equals, primitives.FILTER_EQUALS_SQL),
        (primitives.join_using, primitives.JOIN_USING_SQL),
        (primitives.join_on, primitives.JOIN_ON_SQL),
        (primitives.grouped_max, primitives.GROUPED_MAX_SQL),
        (primitives.row_count, primitives.ROW_COUNT_SQL),
        (primitives.materialized_view, primitives.SQL_MATERIALIZED_VIEW_SQL),
        (primitives.sql_materialized_view, primitives.SQL_MATERIALIZED_VIEW_SQL),
        (primitives.message_stream_source, primitives.MESSAGE_STREAM_SOURCE_SQL),
    ],
)
def test_primitives_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_flatten_and_text(spark, odd_dir):
    messages = tables.reading_messages(spark, odd_dir)
    assert_same_rows(
        spark_rows(primitives.struct_flatten(spark, odd_dir)), spark_rows(codec.decode_messages(messages))
    )
    texts = primitives.payload_to_text(spark, odd_dir)
    assert texts.count() == messages.count()


def test_streaming_table_and_ctas(spark, sf001):
    decoded = codec.decode_messages(tables.reading_messages(spark, sf001))
    assert_same_rows(spark_rows(primitives.streaming_table(spark, sf001)), spark_rows(decoded))
    from frostline.jobs import analytics

    assert_same_rows(
        spark_rows(primitives.sql_create_table_as(spark, sf001)),
        spark_rows(analytics.max_temperature_by_location(spark, sf001)),
    )
    comments = dict(spark_rows(primitives.table_comment(spark, sf001)))
    assert comments == {
        "dim_sensors": COMMENT_DIM_SENSORS,
        "fact_readings": COMMENT_FACT_READINGS_BATCH,
        "fact_warehouse_temperature": COMMENT_FACT_WAREHOUSE_TEMPERATURE,
    }
