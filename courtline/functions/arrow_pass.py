"""Run a per-row Python function over a DataFrame in Arrow batches (``mapInArrow``)."""

from __future__ import annotations

import gc
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows whose values and results are held as Python objects at a time.
ROWS_AT_ONCE = 128


def python_pass(
    df: DataFrame,
    fn: Callable[..., dict | None],
    in_cols: Sequence[str],
    keep_cols: Sequence[str],
    out_schema: T.StructType,
) -> DataFrame:
    """Apply ``fn(*in_values) -> dict`` to every row, emitting ``keep_cols`` plus the dict fields.

    The function runs once per row inside executor tasks; rows travel as Arrow batches,
    and the output is a typed, nested Arrow batch. ``fn`` may return ``None`` to emit the
    row with all computed fields null. A task's memory does not grow with its number of
    rows: batches are limited by their bytes and worked off in small slices.
    """
    from courtline.session import limit_batches, ship_package

    ship_package(df.sparkSession)
    limit_batches(df.sparkSession)
    fields = {f.name: f for f in df.schema.fields}
    full_schema = T.StructType([fields[c] for c in keep_cols] + list(out_schema.fields))
    in_cols = list(in_cols)
    keep_cols = list(keep_cols)
    out_names = [f.name for f in out_schema.fields]
    needed = list(dict.fromkeys(keep_cols + in_cols))

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(full_schema)
        slices = (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, ROWS_AT_ONCE))
        for batch in slices:
            inputs = [batch.column(c).to_pylist() for c in in_cols]
            gc.disable()  # searches for cycles take a third of the time where ``fn`` builds trees
            try:
                results = [fn(*vals) for vals in zip(*inputs)] if inputs else []
            finally:
                gc.enable()
            columns = [batch.column(c).cast(arrow_schema.field(i).type) for i, c in enumerate(keep_cols)]
            for name in out_names:
                columns.append([r.get(name) if r is not None else None for r in results])
            arrays = [
                col if isinstance(col, (pa.Array, pa.ChunkedArray)) else pa.array(col, type=arrow_schema.field(i).type)
                for i, col in enumerate(columns)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.select(*needed).mapInArrow(run, full_schema)
