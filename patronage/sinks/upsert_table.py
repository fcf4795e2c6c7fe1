"""A keyed merge-on-read Parquet table that implements upserts by appending changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.bloom import split_by_keys
from patronage.sinks.run_table import RunTable, sequence_label

SNAPSHOT_EVERY = 32


class UpsertTable:
    """A table whose reads return the latest version of each key.

    An upsert writes only the changed rows. A full snapshot is written every ``snapshot_every``
    upserts, so readers never merge more than that many versions. A read shuffles only the keys
    that changed since the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.changes = RunTable(spark, f"{folder}/changes", schema, "version")
        self._snapshots = RunTable(spark, f"{folder}/snapshots", schema, "version")
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(self, version: str, df: DataFrame) -> None:
        """Insert or replace rows, at most one per key. Retrying the latest version is idempotent.

        Versions must be the :func:`sequence_label` of 0, 1, 2 and so on, without gaps.
        """
        self.changes.write(version, df)
        if (int(version) + 1) % self._snapshot_every == 0 and not self._snapshots.has(
            version
        ):
            self._snapshots.write(version, self.read())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to keys in the materialized table ``matching``."""
        base, delta_versions = self._live_versions()
        deltas = self.changes.read(delta_versions)
        if matching is not None:
            candidates, _ = split_by_keys(
                base.unionByName(deltas), matching, self._keys
            )
            return self._newest(candidates).join(
                matching.select(*self._keys).distinct(), self._keys
            )
        if not delta_versions:
            return base.drop("version")
        maybe_changed, unchanged = split_by_keys(base, deltas, self._keys)
        return unchanged.drop("version").unionByName(
            self._newest(maybe_changed.unionByName(deltas))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self._keys, "version")
        ]
        version = F.col("version").cast("long")
        return df.groupBy(*self._keys).agg(
            *(F.max_by(name, version).alias(name) for name in value_columns)
        )

    def _live_versions(self) -> tuple[DataFrame, list[str]]:
        """Return the latest snapshot (or the first version if none exists) and the later version labels."""
        num_versions = self.changes.count()
        interval = self._snapshot_every
        for delta_start in range(num_versions - num_versions % interval, 0, -interval):
            if self._snapshots.has(label := sequence_label(delta_start - 1)):
                return self._snapshots.read([label]), list(
                    map(sequence_label, range(delta_start, num_versions))
                )
        labels = list(map(sequence_label, range(num_versions)))
        return self.changes.read(labels[:1]), labels[1:]
