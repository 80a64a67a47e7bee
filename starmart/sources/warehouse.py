"""Versioned warehouse tables in the Spark catalog.

Replacing a table never rewrites files in place: each load writes a new folder
``<root>/<table>/<run id>`` and then re-points the catalog table at it. Readers
see either the old or the new version, a failed write leaves the old version in
service, and a table can be rebuilt from the table it is replacing (which a
plain overwrite of the same path refuses). Old versions stay on storage until
an operator removes them.

On a cluster the catalog is the metastore, so the tables outlive the session.
Views defined over ``<database>.<table>`` names follow each new version without
being redefined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import loans
from starmart.session import run_id, shared_dir


def default_root(spark: SparkSession) -> str:
    """A warehouse folder under the folder that all executors share."""
    return shared_dir(spark).rstrip("/") + "/starmart_warehouse"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None = None, database: str = loans.LEAN_DATABASE):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self.database = database
        self.run = run_id()
        self.written: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog/{database}.db'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str, version: str | None = None) -> str:
        """Folder of one version of ``table``; a new, unique folder when no version is given."""
        return f"{self.root}/{table}/{version or run_id()}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def replace(self, table: str, df: DataFrame, version: str | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and point the catalog at it.

        Raises on any write failure, leaving the previous version in service.
        """
        path = self.location(table, version)
        df.write.mode("errorifexists").parquet(path)
        self.point(table, path)
        self.written.append(table)
        return self.read(table)

    def point(self, table: str, path: str) -> None:
        """Let the table read ``path``. Only a change of columns needs the table created anew."""
        name = self.name(table)
        if self.exists(table) and self.read(table).dtypes == self.spark.read.parquet(path).dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")
