"""Marker file and directory listing utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import OutputFolderError
from patronage.frames import create_small_dataframe


class SharedPath:
    """A local, HDFS or object store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self._system.exists(self._path.suffix(f"/{relative_path}"))

    def touch(self, relative_path: str) -> None:
        """Create an empty file at ``relative_path`` under this folder."""
        self._system.create(self._path.suffix(f"/{relative_path}")).close()

    def folders_holding(self, filename: str) -> list[str]:
        """Return the sorted names of the subfolders that contain ``filename``."""
        return sorted(
            status.getPath().getParent().getName()
            for status in self._matching(f"*/{filename}")
        )

    def hidden_entries(self) -> DataFrame:
        """Recursively list the ``path`` of each entry that Spark's readers skip because of its name."""
        paths, prefix = set(), ""
        while len(self._matching(f"{prefix}*")):
            paths.update(
                status.getPath().toString()
                for status in self._matching(f"{prefix}{{_*,.*,*._COPYING_}}")
            )
            prefix += "*/"
        # Exclude names such as _day=1, which Spark reads as partitions.
        return create_small_dataframe(self._spark, zip(paths), "path string").filter(
            "path NOT RLIKE '/_[^/]*=[^/]*$'"
        )

    def require_only(self, pattern: str) -> None:
        """Raise if this path is a file or contains anything besides ``pattern`` matches and Spark marker files.

        Overwrite mode deletes a folder's contents, so a mistyped output path must fail before the write.
        """
        all_entries = self._matching("*")
        allowed_entries = self._matching(f"{{{pattern},_*,.*.crc}}")
        if self.is_file() or len(all_entries) > len(allowed_entries):
            raise OutputFolderError(
                f"Won't replace {self._path.toString()}: it isn't this job's output."
            )

    def make_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on application exit. It must not already exist."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def _matching(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path.suffix(f"/{pattern}")) or []


def replace_table(table: DataFrame, folder: str, file_format: str) -> None:
    """Write a table, overwriting any existing one in the same format. Raise if the folder has other content."""
    SharedPath(table.sparkSession, folder).require_only(f"part-*.{file_format}")
    table.write.save(folder, file_format, "overwrite")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files.

    The file list stays in the JVM and is never copied into Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset, spark).toDF("path")
