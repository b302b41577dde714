"""Executor-side file access for formats that Spark has no reader or writer for."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from stockwright.folders import qualified_uri

# Resolves a Hadoop URI to an Arrow file system and a path within it.
FileSystemResolver = Callable[[str], tuple[FileSystem, str]]

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow file system and path. This is the default ``FileSystemResolver``.

    Arrow looks up credentials the same way as each store's native client.
    """
    try:
        return FileSystem.from_uri(to_arrow_uri(uri))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(
            f"tasks cannot open {uri}; pass a locator for its file system"
        ) from error


def resolve_executor_uri(
    spark: SparkSession, folder: str, locator: FileSystemResolver = locate
) -> str:
    """Return the folder's qualified URI, failing fast on the driver if tasks could not open it."""
    uri = qualified_uri(spark, folder)
    locator(uri)
    return uri
