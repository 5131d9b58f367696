"""One callable per named query: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (one Parquet file per
table: ``sensors``, ``readings``, ``reading_messages``), runs the operator or
table job, and returns the result lazily. Jobs that store tables or
checkpoints do so below the session's shared storage root
(:func:`frostline.session.storage_root`), each run in a fresh folder and
database that it leaves in place.
"""
