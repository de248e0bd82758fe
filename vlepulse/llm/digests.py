"""Digests of lists too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def id_list_digests(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """For each binary ``key``, the SHA-256 of its integer ids, ascending, in decimal and joined by commas.

    Ranges of keys and ids are written out as text in parallel, so that the one task that must read a long list in
    order gets it in a few pieces and never holds it whole. No rows give no digests.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(k, [i for _, i in run]) for k, run in groupby(
                zip(batch.column("key").to_pylist(), batch.column("id").to_pylist()), lambda r: r[0])]
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in runs], "least": [ids[0] for _, ids in runs],
                                              "part": [",".join(map(str, ids)) for _, ids in runs]})

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for k, part in zip(batch.column("key").to_pylist(), batch.column("part").to_pylist()):
                if k == key:
                    running.update(b"," + part.encode())
                    continue
                if running is not None:
                    done.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256(part.encode())
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "sha256": [d for _, d in done]}, schema=out)
        if running is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "sha256": [running.hexdigest()]}, schema=out)

    out = pa.schema([("key", pa.binary()), ("sha256", pa.string())])
    ids = rows.select(F.col(key).alias("key"), F.col(id_column).cast("long").alias("id"))
    parts = (ids.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
             .mapInArrow(written, "key binary, least long, part string"))
    whole = parts.repartition("key").sortWithinPartitions("key", "least").mapInArrow(digested, "key binary, sha256 string")
    return whole.withColumnRenamed("key", key)
