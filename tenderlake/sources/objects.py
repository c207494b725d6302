"""Object store access. Executors write one file per DataFrame row."""

import io
import posixpath
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tenderlake.operators.payloads import (
    format_error,
    flat_map,
    compute_size_and_sha256,
)
from tenderlake.sources.folders import materialize, to_uri

# These file systems expose partial writes, so write to a temporary file and then rename it.
_RENAMING_FILE_SYSTEMS = ("local", "hdfs")

# Request latency dominates small uploads to a remote store, so run them concurrently.
_REMOTE_WRITES_PER_TASK = 16

# Schema of the tuple returned by `ObjectStore.put`.
PUT_COLUMNS = {"size_bytes": "bigint", "sha256": "string", "error": "string"}


@dataclass(frozen=True)
class StorageLocation:
    """The store root and the prefixes of `<number>/<name>` in object keys and catalogue paths."""

    root: str
    key_prefix: str
    path_prefix: str


class ObjectStore:
    """A directory on local disk, HDFS, S3 or GCS. Each task connects with its own credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._uri = re.sub("^s3[an]:", "s3:", to_uri(spark, root))
        self.root = fs.FileSystem.from_uri(self._uri)[1].rstrip("/")
        self.threads = 1 if self._uri.startswith("file:") else _REMOTE_WRITES_PER_TASK

    @cached_property
    def file_system(self) -> fs.FileSystem:
        return fs.FileSystem.from_uri(self._uri)[0]

    def get(self, key: str) -> bytes:
        with self.file_system.open_input_stream(
            self._path(key), compression=None
        ) as stream:
            return stream.read()

    def put(
        self, key: str, content: BinaryIO
    ) -> tuple[int | None, str | None, str | None]:
        """Write or overwrite the object at `key`. Return its size and hash, or an error."""
        try:
            return *self._replace(self._path(key), partial(self._write, content)), None
        except (OSError, ValueError) as error:
            return None, None, format_error(error)

    def copy(self, source_key: str, target_key: str) -> str | None:
        """Copy an object within the store. Return an error message, or None on success."""
        try:
            write = partial(self.file_system.copy_file, self._path(source_key))
            self._replace(self._path(target_key), write)
        except (OSError, ValueError) as error:
            return format_error(error)
        return None

    def _path(self, key: str) -> str:
        if "\0" in key or {"", ".", ".."} & set(key.split("/")):
            raise ValueError("the key does not name a file inside the store")
        return f"{self.root}/{key}"

    def _replace[T](self, target_path: str, write: Callable[[str], T]) -> T:
        if self.file_system.type_name not in _RENAMING_FILE_SYSTEMS:
            return write(target_path)
        self.file_system.create_dir(posixpath.dirname(target_path))
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
        result = write(temp_path)
        try:
            self.file_system.move(temp_path, target_path)
        except OSError:
            self.file_system.delete_file(temp_path)
            raise
        return result

    def _write(self, content: BinaryIO, path: str) -> tuple[int, str]:
        with self.file_system.open_output_stream(path, compression=None) as stream:
            return compute_size_and_sha256(content, stream)


def write_objects(files: DataFrame, root: str) -> DataFrame:
    """Write each row's `content` to its `doc_path` under `root`, overwriting any existing object.

    Runs eagerly and returns the rows with the size and hash of the bytes written, or with an
    `error`. Writes are idempotent, so task retries are safe.
    """
    store = ObjectStore(files.sparkSession, root)

    def put_object(key: str, content: bytes) -> list[tuple]:
        return [store.put(key, io.BytesIO(content))]

    return materialize(
        flat_map(files, put_object, ["doc_path", "content"], PUT_COLUMNS, store.threads)
    )
