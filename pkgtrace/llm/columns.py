"""Adding columns that Python computes from one text column.

Only the text column travels to the Python workers (in Arrow batches); the
other columns stay in the JVM.  A carried column whose name equals one of the
new columns is replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RESULT = "__computed"
# Texts handled together in a worker: bounds the Python objects alive at once.
ROWS_AT_ONCE = 256


def with_text_columns(docs: DataFrame, compute: Callable[[list[str]], dict[str, object]], schema: str,
                      carry: Iterable[str], text_col: str = "text") -> DataFrame:
    """``carry`` columns of ``docs`` plus the columns of ``schema``.

    ``compute`` gets some texts at a time (null as the empty text) and returns
    one list or Arrow array per column of ``schema``.
    """
    fields = StructType.fromDDL(schema)

    @F.arrow_udf(fields)
    def computed(texts: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, max(1, len(texts)), ROWS_AT_ONCE):
            columns = compute([t or "" for t in texts.slice(start, ROWS_AT_ONCE).to_pylist()])
            arrow = [pa.array(columns[f.name], type=_arrow_type(f.dataType)) for f in fields]
            parts.append(pa.StructArray.from_arrays(arrow, names=fields.names))
        return pa.concat_arrays(parts)

    kept = [c for c in carry if c not in fields.names]
    return (docs.select(*[F.col(f"`{c}`") for c in kept], computed(F.col(text_col)).alias(_RESULT))
            .select(*[F.col(f"`{c}`") for c in kept], f"{_RESULT}.*"))


def map_texts(docs: DataFrame, compute: Callable[[list[str]], dict[str, object]], schema: str, carry: Iterable[str],
              text_col: str = "text") -> DataFrame:
    """Like ``with_text_columns``, for results much larger than the texts.

    They leave the worker a few hundred at a time.  In return, the carried
    columns travel through it too.
    """
    fields = StructType.fromDDL(schema)
    kept = [c for c in carry if c not in fields.names]

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = compute([t or "" for t in part.columns[-1].to_pylist()])
                arrow = [pa.array(columns[f.name], type=_arrow_type(f.dataType)) for f in fields]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrow], names=[*kept, *fields.names])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias(_RESULT))
    return rows.mapInArrow(computed, StructType([*rows.schema.fields[:-1], *fields]))


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)
