"""Persisted customer totals, updated incrementally without reprocessing earlier lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.frames import union_all
from patronage.functions.amounts import MONEY_TYPE
from patronage.operators.bloom import split_by_keys
from patronage.operators.customers import (
    PURCHASE_COLUMNS,
    merge_partial_totals,
    aggregate_customer_invoices,
)
from patronage.sinks.run_table import RunTable, sequence_label
from patronage.sinks.upsert_table import SNAPSHOT_EVERY, UpsertTable
from patronage.sources.ledger import LEDGER_TYPES

_INVOICE_KEY = {"customer_id": "bigint", "invoice_id": "string"}
_LINE_KEY = {"line_id": "bigint"}
_LINE_COLUMNS = _LINE_KEY | {name: LEDGER_TYPES[name] for name in PURCHASE_COLUMNS}


class CustomerTotalsTable:
    """Customer totals, updated by numbered loads of cleaned lines that may arrive out of order.

    Each load's invoices are stored alongside the totals so that an invoice spanning several loads
    is counted once. A load takes effect, and counts as applied, only when its changes to the totals
    are fully written. Each load scans the existing keys and totals, but shuffles only rows that pass
    a Bloom filter built from its own keys. See :func:`aggregate_customer_invoices` for ``exact``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        exact: bool = True,
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        schema = (
            "customer_id bigint, first_invoice_ts timestamp_ntz, last_invoice_ts timestamp_ntz, "
            f"total_transaction bigint, total_unit double, total_price {MONEY_TYPE if exact else 'double'}"
        )
        self._totals = UpsertTable(
            spark, f"{folder}/customers", schema, ["customer_id"], snapshot_every
        )
        self._invoices = RunTable(
            spark, f"{folder}/invoices", f"{schema}, invoice_id string", "load"
        )
        self._lines = RunTable(spark, f"{folder}/lines", _schema(_LINE_COLUMNS), "load")
        self._invoice_keys = _KeyIndex(self._invoices, _INVOICE_KEY, snapshot_every)
        self._line_ids = _KeyIndex(self._lines, _LINE_KEY, snapshot_every)
        self._exact = exact

    def loads(self) -> int:
        """Return the number of applied loads, which is also the next load number."""
        return self._totals.changes.count()

    def apply(self, load_number: int, lines_df: DataFrame) -> bool:
        """Upsert customer totals from a load. Return False if the load was already applied."""
        applied_count = self.loads()
        if load_number > applied_count:
            raise ValueError(
                f"Load {load_number} can't be applied before load {applied_count}."
            )
        if load_number < applied_count:
            return False
        version = sequence_label(load_number)
        self._invoices.write(
            version, aggregate_customer_invoices(lines_df, exact=self._exact)
        )
        partials_df = self._invoices.rows([version])
        if load_number:
            existing_totals_df = self._totals.read(matching=partials_df)
            seen_invoices_df = partials_df.join(
                self._invoice_keys.like(partials_df, load_number),
                list(_INVOICE_KEY),
                "left_semi",
            )
            count_corrections_df = seen_invoices_df.select(
                "customer_id", F.lit(-1).alias("total_transaction")
            )
            for df in (existing_totals_df, count_corrections_df):
                partials_df = partials_df.unionByName(df, allowMissingColumns=True)
        self._totals.upsert(version, merge_partial_totals(partials_df))
        return True

    def add_deliveries(self, deliveries_df: DataFrame) -> bool:
        """Deduplicate by ``line_id`` against earlier calls and apply any new lines as the next load."""
        load_number = self.loads()
        lines_df = deliveries_df.select(*_LINE_COLUMNS)
        version = sequence_label(load_number)
        self._lines.write(
            version,
            lines_df.distinct().join(
                self._line_ids.like(lines_df, load_number), "line_id", "anti"
            ),
        )
        new_lines_df = self._lines.rows([version])
        return not new_lines_df.isEmpty() and self.apply(load_number, new_lines_df)

    def read(self) -> DataFrame:
        """Return one row per customer, with the schema of :func:`aggregate_customer_totals`."""
        return self._totals.read()


class _KeyIndex:
    """Tiered index of the keys in a table that stores one run per load.

    Keys from every ``fanout`` loads are compacted into a segment, every ``fanout`` segments into a
    larger one, and so on. Read and write amplification thus grow logarithmically with the load count.
    """

    def __init__(self, loads: RunTable, key: dict[str, str], fanout: int):
        self._loads = loads
        self._lists = RunTable(
            loads.spark, f"{loads.folder}_keys", _schema(key), "loads"
        )
        self._key = list(key)
        self._fan = max(fanout, 2)

    def like(self, load_df: DataFrame, before_load: int) -> DataFrame:
        """Return keys of loads below ``before_load`` that match ``load_df``, plus Bloom false positives."""
        key_dfs = [self._loads.rows([]).select(self._key)]
        start = 0
        while start < before_load:
            num_loads = 1
            while start + num_loads * self._fan <= before_load:
                num_loads *= self._fan
            key_dfs.append(self._keys(start, num_loads))
            start += num_loads
        return split_by_keys(union_all(key_dfs), load_df, self._key)[0]

    def _keys(self, start: int, num_loads: int) -> DataFrame:
        if num_loads == 1:
            return self._loads.rows(
                list(filter(self._loads.has, [sequence_label(start)]))
            ).select(self._key)
        label = f"{sequence_label(start)}_{num_loads}"
        step = num_loads // self._fan
        if not self._lists.has(label):
            self._lists.write(
                label,
                union_all(
                    self._keys(child_start, step)
                    for child_start in range(start, start + num_loads, step)
                ),
            )
        return self._lists.rows([label])


def _schema(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
