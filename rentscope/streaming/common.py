"""Stream sources, sinks and a runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from rentscope.sources.versioned import VersionedTable


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the parquet files landing in ``folder`` with the declared ``schema``.

    ``file_glob`` keeps only matching file names (for example one table's file in a
    folder of tables); ``max_files_per_trigger`` bounds the work of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


RESULT = "result"


def stream_batch(batch: DataFrame, batch_id: int) -> tuple[str, int]:
    """Names a batch: the stream, which keeps its id over restarts, and the batch's number."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id


def replace_with_batch(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """A batch sink that makes the batch the table's whole content.

    With complete output every batch holds the whole result, so rerunning a batch after a failure
    gives the same table again. Readers always meet a finished result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit(table.current(), table.write_part(batch, RESULT), stream_batch(batch, batch_id))

    return write


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; raise if the stream failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
