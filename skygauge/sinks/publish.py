"""Publish complete output directories at a stable path, for tools that read the files directly."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from skygauge.filesystem import FileSystem

_PUBLISHED_MARKER = "_published.json"


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the completed output of :func:`publish`."""
    return FileSystem(spark).exists(f"{path}/{_PUBLISHED_MARKER}")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], object]) -> None:
    """Call ``write_fn`` with a staging directory, then move that directory to ``path``.

    Output is staged under ``_attempts`` next to ``path``, so an interrupted job leaves no partial
    output at ``path``. The previous version is archived under ``_retired``. If ``path`` exists but
    was not published by this function, it is left untouched and ``FileExistsError`` is raised.
    """
    fs = FileSystem(spark)
    if fs.exists(path) and not is_published(spark, path):
        raise FileExistsError(f"{path} was not published by this library")
    parent, name = posixpath.split(path)
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    staging_path = posixpath.join(parent, "_attempts", version)
    write_fn(staging_path)
    fs.create_json(f"{staging_path}/{_PUBLISHED_MARKER}", {"edition": version})
    if fs.exists(path):
        previous_version = fs.read_json(f"{path}/{_PUBLISHED_MARKER}")["edition"]
        fs.move(
            path,
            posixpath.join(parent, "_retired", posixpath.basename(previous_version)),
        )
    fs.move(staging_path, path)
