"""Running a Python function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Texts handed to the function at a time; bounds what one task holds as Python objects.
SLICE_ROWS = 256


def add_text_columns(
    df: DataFrame,
    column: str,
    new_columns: str,
    make: Callable[[], Callable[[str | bytes | None], tuple]],
) -> DataFrame:
    """``df`` with ``new_columns`` (a DDL string) computed from ``column``, row by row.

    ``make`` runs once in each task and returns the function from one value to the tuple of new
    values, so models and caches are set up once.  Input columns whose names clash with new ones
    are replaced.
    """
    new = T.StructType.fromDDL(new_columns)
    kept = df.drop(*[n for n in new.names if n.lower() != column.lower()])
    names = kept.columns + new.names
    at = [c.lower() for c in kept.columns].index(column.lower())
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [compute(x) for x in part.column(at).to_pylist()]
                columns = [pa.array(list(v), t) for v, t in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names)

    return kept.mapInArrow(run, T.StructType([*kept.schema, *new]))
