"""Reading feeds as streams and running stream jobs to completion."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cadenza.sources.schemas import SCHEMAS
from cadenza.sources.store import Store


def path_kind(spark: SparkSession, path: str) -> str | None:
    """Whether ``path`` is a "folder" or a "file" in its own file system, or None if nothing is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(place):
        return None
    return "folder" if system.getFileStatus(place).isDirectory() else "file"


def feed_path(spark: SparkSession, source: str | Store, table: str) -> str:
    """The file-stream path of a feed.

    A folder stands for the files landing in it (every file in it belongs to
    the feed). A store read from files gives its table file, written as a
    one-file glob because a file stream watches a folder or a pattern, not a
    single file.
    """
    path = source.table_location(table) if isinstance(source, Store) else source
    if path_kind(spark, path) == "folder":
        return os.path.join(path, "*.parquet" if path.endswith(".parquet") else "*")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, source: str | Store, table: str,
              files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over a feed with the table's declared schema."""
    return _read_files(spark, source, table, "parquet", SCHEMAS[table], files_per_batch)


def read_feed_paths(spark: SparkSession, source: str | Store, table: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of the paths of a feed's files, whose content isn't read. Column: path."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _read_files(spark, source, table, "binaryFile", schema, files_per_batch).select("path")


def _read_files(spark: SparkSession, source: str | Store, table: str, kind: str, schema: StructType | str,
                files_per_batch: int | None) -> DataFrame:
    if isinstance(source, str) and path_kind(spark, os.path.join(source, f"{table}.parquet")):
        # A folder of store tables: stream this table's file.
        source = Store.from_path(spark, source)
    reader = spark.readStream.format(kind).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(feed_path(spark, source, table))


def schema_problem(spark: SparkSession, path: str, declared: StructType) -> str | None:
    """Why a file can't be read with the declared schema, or None if it can.

    Each declared column must be there with its type. Only the file's footer
    is read; an error of that read is raised.
    """
    jvm = spark._jvm
    file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration())
    try:
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(file)
    except Exception as error:
        if "is not a Parquet file" in str(error):
            return "not a Parquet file"
        raise
    try:
        stored = reader.getFileMetaData().getSchema()
    finally:
        reader.close()
    converter = jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf())
    found = {f.name.lower(): f.dataType for f in StructType.fromJson(json.loads(converter.convert(stored).json()))}
    problems = [f"{f.name} is {found[f.name].simpleString()}" if f.name in found else f"no {f.name}"
                for f in declared if found.get(f.name) != f.dataType]
    return ", ".join(problems) or None


def read_files(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The rows of Parquet files, whose names may have characters of patterns."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in paths]).select(*schema.names)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    run_available(stream.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint)
