"""Rendering any cell as text, for CSV files and text reports.

The rules, applied recursively by type:

* NULL is ``<nil>``;
* a struct is its fields in schema order as ``name: value`` joined by ``, ``;
* a map is its entries sorted by key as ``key: value`` joined by ``, ``
  (an empty map is empty text); a key stored more than once shows its last
  entry;
* a timestamp, zoned or not, is its UTC wall time as ``yyyy-MM-dd HH:mm:ss``
  with the fraction of a second, without trailing zeros, only when non-zero;
* anything else is Spark's plain text of the value.

The expression is built from the schema, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType, TimestampNTZType, TimestampType

from auditlens.functions.params import last_entries
from auditlens.functions.time import utc_wall_time

NIL = "<nil>"


def _text(col: Column, dtype: DataType) -> Column:
    """Text of a value that may be NULL (NULL stays NULL here)."""
    if isinstance(dtype, StructType):
        parts = [
            F.concat(F.lit(f"{f.name}: "), cell_text(col.getField(f.name), f.dataType))
            for f in dtype.fields
        ]
        return F.when(col.isNull(), F.lit(None)).otherwise(F.concat_ws(", ", *parts))
    if isinstance(dtype, MapType):
        entries = F.array_sort(F.map_entries(last_entries(col)))
        rendered = F.transform(
            entries,
            lambda e: F.concat(
                _key_text(e["key"], dtype.keyType), F.lit(": "), cell_text(e["value"], dtype.valueType)
            ),
        )
        return F.array_join(rendered, ", ")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return utc_wall_time(col, dtype).cast("string")
    return col.cast("string")


def _key_text(col: Column, dtype: DataType) -> Column:
    return F.coalesce(_text(col, dtype), F.lit(NIL))


def cell_text(col: Column, dtype: DataType) -> Column:
    """Text of any cell; NULL becomes ``<nil>``."""
    return F.coalesce(_text(col, dtype), F.lit(NIL))


def render_cells(df: DataFrame) -> DataFrame:
    """Every column rendered as text, names and order kept."""
    return df.select(*(cell_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields))
