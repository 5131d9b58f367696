"""A fresh place for one run of a job that stores tables, checkpoints or files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from frostline.session import create_database, new_run_dir


@dataclass(frozen=True)
class Workspace:
    """A run folder below the shared storage root and a database stored inside it."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    root = new_run_dir(spark, label)
    return Workspace(root=root, database=create_database(spark, f"{root}/warehouse"))
