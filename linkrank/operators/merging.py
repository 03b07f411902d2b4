"""Fold the values of every key with a function that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


def _fold(batches: Iterator[pa.RecordBatch], merge: Callable[[Any, Any], Any]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows of equal key; rows arrive sorted, so one value is held at a time."""
    schema = key = value = None
    for batch in batches:
        done: list[tuple] = []
        for next_key, next_value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            if schema is not None and next_key == key:
                value = merge(value, next_value)
                continue
            if schema is not None:
                done.append((key, value))
            schema, key, value = batch.schema, next_key, next_value
        if done:
            yield _batch(done, schema)
    if schema is not None:
        yield _batch([(key, value)], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def merge_by_key(df: DataFrame, key: str, value: str, merge: Callable[[Any, Any], Any]) -> DataFrame:
    """``(key, value)``: all values of each key merged into one of the same type.

    ``merge(a, b)`` is a Python function on plain Python values; order and grouping of the merges
    must not matter to its result. It runs where the rows lie first, so a hot key sends one value
    per task through the shuffle. Null keys form one group; null values are passed to ``merge``.
    """
    pairs = df.select(key, value)
    schema = pairs.schema
    partial = pairs.sortWithinPartitions(key).mapInArrow(lambda batches: _fold(batches, merge), schema)
    return partial.repartition(key).sortWithinPartitions(key).mapInArrow(lambda batches: _fold(batches, merge), schema)
