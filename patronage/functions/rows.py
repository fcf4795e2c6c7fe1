"""Unpivot columns into rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Emit one row per record in a ``select`` or ``agg``. Record values can be columns or literals.

    This builds a multi-row report in a single table scan instead of a union of several scans.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
