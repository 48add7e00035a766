"""An append-only table stored by day whose many small files are merged while a stream adds to it.

A Delta table does this itself. For other formats each micro-batch gets a
folder of its own, ``batches=N_N``, and merged batches one in place of theirs,
``batches=A_B``. The table's name stands for the widest complete folders, so a
batch redone after a stop replaces its first attempt, and a reader sees the
rows of a merge either before or after it, never twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.streaming import storage

SPAN = "batches"


def delta_installed(spark: SparkSession) -> bool:
    """Whether this session can read and write Delta tables."""
    return bool(spark.sparkContext._jvm.org.apache.spark.util.Utils.classIsLoadable("io.delta.tables.DeltaTable"))


@dataclass
class DailyFolders:
    """The table ``name`` of rows with ``schema``, stored at ``path`` by the date column ``day``.

    The name is a view of this session; :meth:`refresh` names the table in
    another. Folders that a merge replaced are removed one merge later, for
    readers that have opened them; those of an earlier run are left in place.
    """

    spark: SparkSession
    name: str
    path: str
    schema: T.StructType
    day: str
    file_format: str = "parquet"
    _written: set[str] = field(default_factory=set)
    _replaced: list[str] = field(default_factory=list)

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path.rstrip('/')}/{SPAN}={first}_{last}"

    def spans(self) -> list[tuple[int, int]]:
        """First and last batch of the fewest complete folders that hold every batch so far."""
        found = [tuple(map(int, n.partition("=")[2].split("_"))) for n in storage.names(self.spark, self.path) if n.startswith(f"{SPAN}=")]
        out: list[tuple[int, int]] = []
        for first, last in sorted(found, key=lambda span: (span[0], -span[1])):
            if (not out or first > out[-1][1]) and storage.exists(self.spark, f"{self._folder(first, last)}/_SUCCESS"):
                out.append((first, last))
        return out

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        if not spans:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(SPAN, T.StringType())])
        reader = self.spark.read.format(self.file_format).schema(stored).option("basePath", self.path)
        return reader.load([self._folder(*span) for span in spans]).select(*self.schema.names)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        # Rows of one day go to few files, and a day too large for one task is split.
        by_day = rows.select(*self.schema.names).hint("rebalance", self.day)
        folder = self._folder(first, last)
        by_day.write.mode("overwrite").format(self.file_format).partitionBy(self.day).save(folder)
        self._written.add(folder)

    def refresh(self) -> DataFrame:
        """Let the table's name stand for all rows stored by now."""
        rows = self._read(self.spans())
        rows.createOrReplaceTempView(self.name)
        return rows

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch, unless a merge already holds them."""
        if not any(first <= batch_id <= last and first < last for first, last in self.spans()):
            self._write(batch, batch_id, batch_id)
        self.refresh()

    def merge(self) -> None:
        """Merge the newest folder with each older one that is at most twice as large as all after it.

        A row's folder grows by half or more whenever the row is rewritten, so
        that happens seldom however long the table gets.
        """
        spans = self.spans()
        sizes = [sum(size for _, size in storage.files_below(self.spark, self._folder(*span))) for span in spans]
        start, total = len(spans) - 1, sum(sizes[-1:])
        while start > 0 and sizes[start - 1] <= 2 * total:
            start -= 1
            total += sizes[start]
        old = spans[max(start, 0) :]
        if len(old) < 2:
            return
        self._write(self._read(old), old[0][0], old[-1][1])
        self.refresh()
        for folder in self._replaced:
            storage.remove(self.spark, folder)
        self._replaced = [folder for span in old if (folder := self._folder(*span)) in self._written]
