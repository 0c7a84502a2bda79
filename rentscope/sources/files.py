"""Files in any store that Spark reads, through the session's own file systems."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The file system of a path, and the path there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = located(spark, path)
    return store.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, place = located(spark, path)
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``, sorted; none if it doesn't exist."""
    store, place = located(spark, path)
    if not store.exists(place):
        return []
    return sorted(s.getPath().getName() for s in store.listStatus(place) if s.isDirectory())


def names_under(spark: SparkSession, path: str) -> list[str]:
    """Names of everything right under ``path``; none if it doesn't exist."""
    store, place = located(spark, path)
    return [s.getPath().getName() for s in store.listStatus(place)] if store.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    store, place = located(spark, path)
    stream = store.open(place)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears whole; an existing one is refused."""
    store, place = located(spark, path)
    draft = place.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = store.create(draft, False)
    stream.write(text.encode("utf-8"))
    stream.close()
    if store.exists(place) or not store.rename(draft, place):
        store.delete(draft, False)
        raise FileExistsError(f"another writer has made {path}")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller has made itself."""
    store, place = located(spark, path)
    store.delete(place, True)


def state_of(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, times) that changes with them."""
    digest = hashlib.sha1()
    for path in paths:
        store, place = located(spark, path)
        files, found = store.listFiles(place, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        digest.update("\n".join([path, *sorted(found), ""]).encode("utf-8"))
    return digest.hexdigest()[:16]
