"""Reading and writing Parquet tables of the staging, warehouse and report layers.

A layer is a folder holding one Parquet table per name. Writes always replace
(``overwrite``) so that a rerun leaves one copy, never two. Publishing a set
of tables that readers must see together goes through
:mod:`starmart.sources.store`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_folder
from starmart.sources.schemas import STAGING_SCHEMAS, STAGING_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; the schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(root, name))


def read_staging(spark: SparkSession, root: str,
                 names: Iterable[str] = STAGING_TABLES) -> dict[str, DataFrame]:
    """The staging tables under ``root``, read under their declared schemas.

    Passing the schema skips schema discovery from the Parquet footers on the
    driver, and any extra column a file may carry is ignored; Parquet then
    reads only the columns a query uses.
    """
    return {name: spark.read.schema(STAGING_SCHEMAS[name]).parquet(table_path(root, name))
            for name in names}


def write_table(df: DataFrame, root: str, name: str, *,
                partition_by: Iterable[str] = ()) -> str:
    """Store ``df`` as table ``name`` under ``root``, replacing an earlier copy."""
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def pin(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later stages start from the written files, so a lost executor costs only
    the tasks it was running, and iterative jobs keep a short lineage.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
