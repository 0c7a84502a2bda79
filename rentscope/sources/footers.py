"""Which columns all part files of a Parquet table have.

Spark fills a column that a part file lacks with NULL, whatever schema it is given, so jobs that
count on a column must know that every file has it. That stands in the file footers. They are read
side by side through the session's own file systems, each file once per process: tables that grow
only cost the footers of their new files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from rentscope.sources.files import located

READERS = 16

#: Columns by file with its size and time, and shared columns by table with its extent.
_FILES: dict[str, frozenset[str]] = {}
_TABLES: dict[str, tuple[str, frozenset[str]]] = {}


def shared_columns(spark: SparkSession, path: str) -> frozenset[str]:
    """Names, in lower case, of the columns that every part file at ``path`` has."""
    extent = _extent(spark, path)
    if path not in _TABLES or _TABLES[path][0] != extent:
        files = spark.read.schema("_ int").parquet(path).inputFiles()
        with ThreadPoolExecutor(READERS) as readers:
            found = set(readers.map(lambda file: _columns(spark, file), files))
        _TABLES[path] = extent, frozenset.intersection(*found) if found else frozenset()
    return _TABLES[path][1]


def _extent(spark: SparkSession, path: str) -> str:
    """Number and size of the files at ``path`` and its time of change, to tell when it changes."""
    store, place = located(spark, path)
    if not store.exists(place):
        return ""
    whole = store.getContentSummary(place)
    return f"{whole.getFileCount()} {whole.getLength()} {store.getFileStatus(place).getModificationTime()}"


def _columns(spark: SparkSession, file: str) -> frozenset[str]:
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    status = place.getFileSystem(conf).getFileStatus(place)
    state = f"{file} {status.getLen()} {status.getModificationTime()}"
    if state not in _FILES:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromStatus(status, conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            _FILES[state] = frozenset(f.getName().lower() for f in reader.getFileMetaData().getSchema().getFields())
        finally:
            reader.close()
    return _FILES[state]
