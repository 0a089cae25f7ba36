"""The snapshot of current values, kept as complete versions.

Every change writes a whole new version into a folder of its own, named after the run's
tick. A version counts from the moment its `_SUCCESS` file exists, which Spark writes last.
So readers see all rows from before a change or all from after it, a write that fails
changes nothing, and a run that comes late doesn't hide the values of newer runs.

A version has one row for each series. Versions lie in one folder for each day, so that
finding the newest one stays quick.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewership import schemas

START = datetime(1970, 1, 1, tzinfo=timezone.utc)


def source_label(source: str = "source"):
    """A partition name for each source; empty and missing ones have their own."""
    return F.coalesce(F.concat(source, F.lit(".")), F.lit("none"))


class Snapshot:
    """Versions of the snapshot below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _names(self, folder: str) -> list[str]:
        """Names below a folder, newest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted((s.getPath().getName() for s in fs.listStatus(path)), reverse=True) if fs.exists(path) else []

    def versions(self):
        """Folder and tick of all complete versions, newest first."""
        for day in self._names(self.root):
            for name in self._names(f"{self.root}/{day}"):
                if "_SUCCESS" in self._names(f"{self.root}/{day}/{name}"):
                    yield f"{self.root}/{day}/{name}", datetime.strptime(name[:20], "%Y%m%d%H%M%S%f").replace(tzinfo=timezone.utc)

    def read(self, before: datetime | None = None, until: datetime | None = None) -> DataFrame:
        """The newest version; with ``before`` or ``until``, the newest one written by a run
        before or up to that tick. Empty if there is none."""
        before, until = (t and t.astimezone(timezone.utc) for t in (before, until))
        for folder, tick in self.versions():
            if (before is None or tick < before) and (until is None or tick <= until):
                return self.spark.read.schema(schemas.LATEST).parquet(folder).select(*schemas.LATEST.fieldNames())
        return self.spark.createDataFrame([], schemas.LATEST)

    def write(self, rows: DataFrame, tick: datetime = START) -> None:
        """Adds a version that holds exactly ``rows``, as the run at ``tick`` left them."""
        tick = tick.astimezone(timezone.utc)
        made = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")  # orders versions of one tick
        folder = f"{self.root}/{tick:%Y%m%d}/{tick:%Y%m%d%H%M%S%f}-{made}-{uuid.uuid4().hex[:8]}"
        (rows.select(*schemas.LATEST.fieldNames()).withColumn("source_label", source_label())
         .write.partitionBy("source_label").parquet(folder))

    def replace(self, sources: list[str], rows: DataFrame, tick: datetime) -> None:
        """A version in which ``rows`` replace all rows of ``sources``; other sources keep what
        the runs up to ``tick`` left."""
        kept = self.read(until=tick).where(~F.coalesce(F.col("source").isin(sources), F.lit(False)))
        self.write(kept.unionByName(rows.select(*schemas.LATEST.fieldNames())), tick)
