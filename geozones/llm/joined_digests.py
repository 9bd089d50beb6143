"""SHA-256 of a group's values joined in order, without holding the group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SHA-256 of nothing.
EMPTY = hashlib.sha256(b"").hexdigest()


def digest_runs(rows: DataFrame, keys: list[str], value: str, separator: str) -> DataFrame:
    """Per group: `keys` and `sha256`, the lower-case hex digest of its values joined by `separator`.

    All rows of a group must lie together in one partition, in the order in which they are joined.
    """
    types = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys]
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        group, digest = None, None
        for batch in batches:
            schema = pa.schema([*[batch.schema.field(k) for k in range(len(keys))], pa.field("sha256", pa.string())])
            done = []
            *ids, values = [column.to_pylist() for column in batch.columns]
            for *found, text in zip(*ids, values):
                if found == group:
                    digest.update(between)
                else:
                    if digest:
                        done.append([*group, digest.hexdigest()])
                    group, digest = found, hashlib.sha256()
                digest.update((text or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], f.type) for k, f in enumerate(schema)], schema=schema)
        if digest:
            last = [*group, digest.hexdigest()]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema)], schema=schema)

    return rows.select(*keys, value).mapInArrow(run, ", ".join([*types, "sha256 string"]))


#: Neighbouring numbers joined before a group's text comes together in one task.
_SPAN = 4096


def digest_numbers(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """Per group: `keys` and `sha256` of its distinct whole numbers, ascending, in decimal, joined by commas.

    Spans of neighbouring numbers are joined first, so that a group of very many numbers is few rows.
    """
    span = F.floor(F.col(number) / _SPAN).alias("_span")
    spans = rows.groupBy(*keys, span).agg(F.array_join(F.array_sort(F.collect_set(number)), ",").alias("_numbers"))
    return digest_runs(spans.repartition(*keys).sortWithinPartitions(*keys, "_span"), keys, "_numbers", ",")
