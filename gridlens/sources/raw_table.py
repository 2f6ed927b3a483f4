"""The raw revision log as a stored table that is replaced as a whole or not at all."""

from __future__ import annotations

import math
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.schemas import RAW_COLUMNS, RAW_SCHEMA
from gridlens.sources.sinks import append_raw, path_exists
from gridlens.sources.tables import read_raw

LAYOUT = ["ingestion_date", "filter_id", "region", "timestamp_ms"]
#: Rows that one task of a compaction sorts.  Parquet stores a row in a few bytes, so the size of
#: stored files says little about the memory that their rows take.
TASK_ROWS = 1_000_000


def loaded_between(first: date, last: date) -> Column:
    """Whether a row was loaded on one of these dates; never null."""
    return F.coalesce(F.col("ingestion_date").between(first, last), F.lit(False))


class RawTable:
    """Raw rows below ``path``, partitioned by ingestion date.

    Rows lie in a data folder of their own.  An empty file in ``_versions`` names the folder
    that counts, and the newest such file wins.  Replacing the table writes a new folder
    first and that one file last, so whenever a job stops, readers find the old table or the
    new one, whole.  This needs no rename and therefore also holds on object stores.

    Rows that were withdrawn lie in ``_withdrawn``, in a folder named like the data folder
    that was written with it.  The one version file thus publishes both, and no stop can
    leave a row in both tables or in neither.

    One job at a time may write.  Earlier folders stay for jobs that still read them; the
    table's owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _files(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        """Names of the version files, such as ``00000002.rows-1f0c``, oldest first."""
        pattern, fs = self._files(f"{self.path}/_versions/*")
        return sorted(f.getPath().getName() for f in fs.globStatus(pattern) or [])

    def folder(self) -> str | None:
        """The data folder that counts, or None before the first load."""
        versions = self._versions()
        return f"{self.path}/{versions[-1].split('.')[1]}" if versions else None

    def read(self) -> DataFrame:
        folder = self.folder()
        return read_raw(self.spark, folder) if folder else self.spark.createDataFrame([], RAW_SCHEMA)

    def append(self, rows: DataFrame) -> dict:
        """Add rows as they are, repeats included.  Returns the row and null counts."""
        folder = self.folder()
        if folder:
            return append_raw(rows, folder)
        folder = self._new_folder()
        counts = append_raw(rows, folder)
        self._publish(folder)
        return counts

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table.  They may come from the table itself."""
        folder = self._new_folder()
        rows.select(*RAW_COLUMNS).write.partitionBy("ingestion_date").parquet(folder)
        self._publish(folder)

    def compact(self, file_bytes: int = 256 << 20) -> None:
        """Drop exact copies and merge the small files of each ingestion date.

        A date gets one file, or several once it has more than ``file_bytes`` or than one task
        can sort.
        """
        folder = self.folder()
        if folder:
            path, fs = self._files(folder)
            stored_bytes = fs.getContentSummary(path).getLength()
            rows = read_raw(self.spark, folder)
            parts = max(math.ceil(stored_bytes / file_bytes), math.ceil(rows.count() / TASK_ROWS))
            self.replace(compacted(rows, parts))

    def withdrawn(self) -> DataFrame:
        """The rows that were withdrawn and not put back, repeats included."""
        for version in reversed(self._versions()):
            path = self._withdrawn_path(version.split(".")[1])
            if path_exists(self.spark, path):
                return read_raw(self.spark, path)
        return self.spark.createDataFrame([], RAW_SCHEMA)

    def withdraw(self, first: date, last: date) -> None:
        """Move all rows that were loaded from ``first`` to ``last`` to the withdrawn rows."""
        self._move(self.read(), self.withdrawn(), first, last, back=False)

    def put_back(self, first: date, last: date) -> None:
        """Move the withdrawn rows of these ingestion dates back to the table."""
        self._move(self.withdrawn(), self.read(), first, last, back=True)

    def _move(self, source: DataFrame, target: DataFrame, first: date, last: date, back: bool) -> None:
        chosen = loaded_between(first, last)
        if source.where(chosen).isEmpty():
            return
        left, grown = source.where(~chosen), target.unionByName(source.where(chosen))
        rows, withdrawn = (grown, left) if back else (left, grown)
        folder = self._new_folder()
        withdrawn.write.partitionBy("ingestion_date").parquet(self._withdrawn_path(folder.rsplit("/", 1)[1]))
        rows.write.partitionBy("ingestion_date").parquet(folder)
        self._publish(folder)

    def _withdrawn_path(self, folder_name: str) -> str:
        return f"{self.path}/_withdrawn/{folder_name}"

    def _new_folder(self) -> str:
        return f"{self.path}/rows-{uuid.uuid4().hex}"

    def _publish(self, folder: str) -> None:
        versions = self._versions()
        number = int(versions[-1].split(".")[0]) + 1 if versions else 1
        marker, fs = self._files(f"{self.path}/_versions/{number:08d}.{folder.rsplit('/', 1)[1]}")
        fs.create(marker, False).close()


def compacted(raw: DataFrame, parts: int) -> DataFrame:
    """One row per distinct raw row, laid out for a table partitioned by ingestion date.

    Rows are dealt into ``parts`` ranges of date, series and time.  Copies meet in one range,
    so the same shuffle serves the removal of copies, the sizes of files and their order.  A
    date with few rows gets one file, a large one several.
    """
    return (raw.repartitionByRange(max(parts, 1), *LAYOUT).dropDuplicates(RAW_COLUMNS)
            .sortWithinPartitions(*LAYOUT, "fetched_at"))
