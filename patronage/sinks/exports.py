"""A folder of named CSV exports, each replaced atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.files import SharedPath
from patronage.sinks.csv_files import csv_writer, read_csv, write_csv


class ExportFolder:
    """CSV exports stored under ``<folder>/export=<name>``, each marked with its input fingerprint.

    Dynamic partition overwrite stages the new partition and swaps it in on job commit, so the
    previous export stays in place until the new one is complete. ``fingerprint`` identifies the
    inputs: an export with a matching marker file doesn't need to be recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self._spark = spark
        self._folder = folder
        self._marker = f"_MADE_FROM_{fingerprint}"

    def is_current(self, *names: str) -> bool:
        """Return whether all the named exports match the current input fingerprint."""
        return all(
            SharedPath(self._spark, self.path(name)).holds(self._marker)
            for name in names
        )

    def publish(self, name: str, df: DataFrame) -> None:
        if df.isEmpty():
            # An empty DataFrame produces no partition, so dynamic overwrite would replace nothing.
            write_csv(df, self.path(name))
        else:
            writer = csv_writer(df.withColumn("export", F.lit(name)))
            writer.save(
                self._folder, partitionBy="export", partitionOverwriteMode="dynamic"
            )
        SharedPath(self._spark, self.path(name)).touch(self._marker)

    def read(self, name: str, schema: str) -> DataFrame:
        return read_csv(self._spark, self.path(name), schema)

    def path(self, name: str) -> str:
        return f"{self._folder}/export={name}"
