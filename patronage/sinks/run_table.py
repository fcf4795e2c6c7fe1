"""A Parquet table partitioned by run label, such as an analysis date, load or micro-batch."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.files import SharedPath
from patronage.frames import create_small_dataframe

_FINISHED = "_FINISHED"
_OUTDATED = "_OUTDATED"


def sequence_label(number: int) -> str:
    """Zero-pad a sequence number so that labels sort in numeric order."""
    return f"{number:010d}"


class RunTable:
    """A table with one partition per run, named ``<column>=<label>``.

    A run is committed only once its marker file exists, so partial writes are never read.
    Rewriting a label overwrites only that run. Runs are ordered lexicographically by label.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, column: str = "run"
    ):
        self.spark = spark
        self.folder = folder
        self.column = column
        self._schema = f"{schema}, {column} string"
        self._fields = StructType.fromDDL(schema).fields
        self._path = SharedPath(spark, folder)

    def finished(self) -> list[str]:
        """Return the labels of the committed runs, oldest first."""
        return [
            name.partition("=")[2] for name in self._path.folders_holding(_FINISHED)
        ]

    def has(self, label: str) -> bool:
        """Return whether the given run is committed."""
        return self._path.holds(self._marker(label))

    def count(self) -> int:
        """Count the runs, assuming their labels are the :func:`sequence_label` of 0, 1, 2 and so on.

        Exponential search avoids a directory listing and takes about 40 lookups for a million runs.
        """
        upper = 1
        while self.has(sequence_label(upper - 1)):
            upper *= 2
        return bisect_left(
            range(upper),
            True,
            upper // 2,
            key=lambda n: not self.has(sequence_label(n)),
        )

    def write(self, label: str, df: DataFrame) -> None:
        """Write and commit ``df`` as a single run."""
        self._typed(df).write.parquet(
            f"{self.folder}/{self._partition(label)}", "overwrite"
        )
        self._path.touch(self._marker(label))

    def write_runs(self, labels: Sequence[str], df: DataFrame) -> None:
        """Write multiple runs in one job. The partition column holds each row's run label."""
        # Dynamic overwrite skips runs with no rows. A leftover marker identifies those stale partitions.
        stale_markers = {
            label: f"{self._partition(label)}/{_OUTDATED}" for label in labels
        }
        for stale_marker in stale_markers.values():
            self._path.touch(stale_marker)
        writer = self._typed(df, self.column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder, "overwrite", partitionBy=self.column)
        for label, stale_marker in stale_markers.items():
            if self._path.holds(stale_marker):
                self.write(label, df.limit(0))
            else:
                self._path.touch(self._marker(label))

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the given runs (all committed runs by default), with the label as a string column."""
        labels = self.finished() if labels is None else labels
        if not labels:
            return create_small_dataframe(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/{self._partition(label)}" for label in labels)
        )

    def rows(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but without the label column."""
        return self.read(labels).drop(self.column)

    def latest(self) -> DataFrame:
        """Return the rows of the latest committed run."""
        return self.rows(self.finished()[-1:])

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.select(
            *(F.col(f.name).cast(f.dataType) for f in self._fields), *extra_columns
        )

    def _partition(self, label: str) -> str:
        return f"{self.column}={label}"

    def _marker(self, label: str) -> str:
        return f"{self._partition(label)}/{_FINISHED}"
