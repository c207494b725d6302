"""Helpers for processing binary file content in Python, where Spark has no built-in functions."""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}

# Flush an output batch once it reaches either limit, however much a single input row yields.
_BATCH_BYTES = 16 * 1024 * 1024
_BATCH_ROWS = 10_000

_READ_BYTES = 1024 * 1024


def compute_size_and_sha256(
    stream: BinaryIO, copy_to: BinaryIO | None = None
) -> tuple[int, str]:
    """Return a stream's size and SHA-256, reading and optionally copying it in chunks."""
    size, digest = 0, hashlib.sha256()
    while chunk := stream.read(_READ_BYTES):
        size += len(chunk)
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return size, digest.hexdigest()


def format_error(error: Exception) -> str:
    """Format an exception for storage in a row."""
    return f"{type(error).__name__}: {error}"


def _iter_bounded_chunks(
    results_by_row: Iterable[Iterable[tuple]],
) -> Iterator[tuple[list[int], list[tuple]]]:
    """Yield a batch's results in size-limited chunks of (input row indices, results)."""
    row_indices, results, size = [], [], 0
    for row_index, row_results in enumerate(results_by_row):
        for result in row_results:
            row_indices.append(row_index)
            results.append(result)
            size += sum(
                len(value) for value in result if isinstance(value, (bytes, str))
            )
            if size >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                yield row_indices, results
                row_indices, results, size = [], [], 0
    if results:
        yield row_indices, results


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_schema: Mapping[str, str],
    threads: int = 1,
) -> DataFrame:
    """Apply `func` to each row's `input_cols` and return one row per tuple it produces.

    Existing columns are passed through, except for binary and array columns. For network-bound
    functions, set `threads` to run calls concurrently within each task.
    """
    input_dtypes = df.drop(*output_schema).dtypes
    passthrough_schema = {
        name: dtype
        for name, dtype in input_dtypes
        if not dtype.startswith(("binary", "array"))
    }

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        columns = {name: batch[name].take(row_indices) for name in passthrough_schema}
        for (name, dtype), values in zip(output_schema.items(), zip(*results)):
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
        return pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            map_func = pool.map if threads > 1 else map
            for batch in batches:
                results_by_row = map_func(
                    func, *[batch[name].to_pylist() for name in input_cols]
                )
                for row_indices, results in _iter_bounded_chunks(results_by_row):
                    yield build_batch(batch, row_indices, results)

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**passthrough_schema, **output_schema}.items()
    )
    return df.mapInArrow(process_partition, schema)
