"""Running NumPy code over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Bytes of text looked at together, where that saves rows from the shuffle; a longer single text goes alone.
SLICE_BYTES = 8_000_000
#: Bytes of text handed to a compute function at once.
COLUMN_BYTES = 2_500_000


def text_slices(batch: pa.RecordBatch, text_column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``size`` bytes of text each."""
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(text_column)), 0).to_numpy(False))
    at = 0
    while at < batch.num_rows:
        limit = (sizes[at - 1] if at else 0) + size
        to = max(at + 1, int(np.searchsorted(sizes, limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def add_columns(df: DataFrame, text_column: str, fields: list[StructField],
                compute: Callable[[pa.Array], list[pa.Array]], carry: list[str] | None = None) -> DataFrame:
    """Return the columns ``carry`` of ``df`` (all by default) with the columns that ``compute`` derives from the text.

    ``compute`` gets the texts of some rows (null texts as empty) and returns one array for each of ``fields``. A
    column of ``df`` whose name equals a new one, in any letter case, gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in new]
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text_column}`"].alias("\x01text"))
    schema = StructType([source.schema[c] for c in kept] + fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [f.type for f in to_arrow_schema(schema)]
        for batch in batches:
            for part in text_slices(batch, "\x01text", COLUMN_BYTES):
                made = compute(pa.compute.fill_null(part.column("\x01text"), ""))
                columns = [*part.columns[:-1], *made]
                yield pa.RecordBatch.from_arrays([c if c.type == t else c.cast(t) for c, t in zip(columns, types)],
                                                 names=names)

    return source.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join batches of rows sorted by ``key`` into tables of about ``rows`` rows that split no group."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, size = table.slice(cut).to_batches(), table.num_rows - cut
    if size:
        yield pa.Table.from_batches(held).combine_chunks()
