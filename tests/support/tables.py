"""Helpers for writing small test tables, reading them without Spark, and comparing results."""

import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tenderlake.sources.lake import Lake
from tenderlake.streaming.runner import read_feed

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(20,2)": pa.decimal128(20, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
    "array<string>": pa.list_(pa.string()),
    "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def to_arrow(table, rows):
    """Convert dict rows to an Arrow table, filling missing columns with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


class Dataset:
    """A directory of Parquet input tables."""

    def __init__(self, folder):
        self.path = str(folder)

    @classmethod
    def write(cls, folder, tables):
        Path(folder).mkdir(exist_ok=True)
        for table, rows in tables:
            pq.write_table(
                to_arrow(table, rows), Path(folder) / f"{table.name}.parquet"
            )
        return cls(folder)

    def rows(self, table):
        return pq.read_table(f"{self.path}/{table.name}.parquet").to_pylist()

    def sql(self, query, *overrides):
        """Run a DuckDB query over the tables; each (table, rows) override replaces that table."""
        # Multithreaded joins intermittently fail an internal assertion in DuckDB 2.0.
        with duckdb.connect(config={"threads": 1}) as connection:
            override_tables = {
                table.name: to_arrow(table, rows) for table, rows in overrides
            }
            for file in Path(self.path).glob("*.parquet"):
                if file.stem in override_tables:
                    connection.register(file.stem, override_tables[file.stem])
                elif file.stem in query:
                    connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
            cursor = connection.execute(query)
            column_names = [column[0] for column in cursor.description]
            return [dict(zip(column_names, row)) for row in cursor.fetchall()]


class Feed:
    """A streaming file source for tests; each delivered file becomes one micro-batch."""

    def __init__(self, spark, table, folder):
        self.table = table
        self.folder = Path(folder)
        self.delivered = 0
        self.folder.mkdir(exist_ok=True)
        self.stream = read_feed(spark, table, folder, files_per_batch=1)

    def deliver(self, *batches):
        for rows in batches:
            self.delivered += 1
            staging_path = self.folder / ".arriving"
            pq.write_table(to_arrow(self.table, rows), staging_path)
            os.utime(staging_path, (self.delivered, self.delivered))
            staging_path.rename(self.folder / f"{self.delivered}.parquet")
        return self.stream


def records(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist() if isinstance(df, DataFrame) else list(df)


def pick(row, *columns):
    return {name: row[name] for name in columns}


def _sort_key(row):
    non_float_values = [
        value for _, value in sorted(row.items()) if not isinstance(value, float)
    ]
    return [
        repr(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in non_float_values
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs are non-empty and contain the same rows, ignoring order."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert expected, "nothing was expected, so nothing is tested"
    for row, expected_row in zip(actual, expected):
        matches = row.keys() == expected_row.keys() and all(
            _values_match(row[name], expected_row[name]) for name in row
        )
        assert matches, f"\n   got {row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before(table, method, after=0):
    """Allow `after` matching writes, inject a failure before the next, and expect it to propagate."""
    original_write = getattr(Lake, method)
    allowed_writes = []

    def write_or_fail(lake, target_table, *args):
        if target_table == table:
            if len(allowed_writes) == after:
                raise InterruptedError("stopped by the test")
            allowed_writes.append(target_table)
        return original_write(lake, target_table, *args)

    with mock.patch.object(Lake, method, write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
