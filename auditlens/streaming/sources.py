"""Reading audit files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    path: str,
    pattern: str = "*.parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files appended to the folder ``path`` whose names match ``pattern``, as a stream.

    ``path`` may also be a pattern that names one file.

    A stream needs its schema up front; when none is given it is read from the
    files present now.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream resuming from ``checkpoint``.

    With no ``trigger`` it processes everything available now and returns when
    done.  With one (for example ``{"processingTime": "1 minute"}``) it keeps
    running and the started query is returned for the caller to manage.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        return writer.trigger(**trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
