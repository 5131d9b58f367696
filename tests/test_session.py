from frostline.jobs.workspace import new_workspace
from frostline.session import storage_root


def test_storage_follows_the_session_checkpoint_dir(spark):
    root = storage_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    ws = new_workspace(spark, "where")
    assert ws.root.startswith(root + "/")
    location = spark.sql(f"DESCRIBE DATABASE {ws.database}").where("info_name = 'Location'").collect()[0].info_value
    assert ws.root in location
