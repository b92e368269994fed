"""A versioned store for sets of tables that readers must see together.

Each publish writes all its tables into a fresh version folder and only then
appends one row to the store's commit log. Readers resolve the latest
committed version, so they never see a half-written table, and a failed or
interrupted run leaves the previous version in place. Rerunning a publish
writes a new version that replaces the old one for every reader; nothing is
appended to an existing table.

Old versions stay on storage; their retention is left to the operator. The
store itself never deletes anything.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import table_path


class TableStore:
    """Tables under ``root``, published as atomic, versioned sets."""

    def __init__(self, spark: SparkSession, root: str, parallel_writes: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parallel_writes = parallel_writes

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current_version(self) -> str | None:
        """Folder of the latest committed version, or None before the first publish."""
        try:
            log = self.spark.read.parquet(self._commits)
        except AnalysisException:
            return None
        latest = log.orderBy(F.desc("committed_at"), F.desc("version")).select("version").first()
        return None if latest is None else f"{self.root}/{latest['version']}"

    def read(self, name: str) -> DataFrame:
        """Table ``name`` of the latest committed version."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(table_path(version, name))

    def read_all(self, names) -> dict[str, DataFrame]:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return {n: self.spark.read.parquet(table_path(version, n)) for n in names}

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Write ``tables`` as a new version and commit it; returns its folder."""
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.root}/{version}"

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            df.write.mode("overwrite").parquet(table_path(folder, name))

        # The tables are independent jobs: submit them together so small ones
        # share the cluster with large ones; the commit waits for all.
        with ThreadPoolExecutor(max_workers=max(1, min(self.parallel_writes, len(tables)))) as pool:
            list(pool.map(write, tables.items()))
        self.spark.createDataFrame(
            [(version, int(time.time() * 1000))], "version string, committed_at long"
        ).coalesce(1).write.mode("append").parquet(self._commits)
        return folder
