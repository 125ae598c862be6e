"""Distributed file listing and reading on the executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, and hold the whole
listing on the driver. Here the listing is a DataFrame that includes every matching file. Executors access the
directory through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.runtime import literal_rows, materialize
from fundlake.sources import files

# Target bytes per task, target bytes per Arrow batch, and the estimated cost in bytes of opening a file.
TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
FILE_OPEN_COST_BYTES = 1 << 20


def arrow_uri(spark: SparkSession, directory: str) -> str:
    """Convert a directory path to an Arrow-compatible URI."""
    return quote(files.qualify_path(spark, directory).rstrip("/"), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list files as relative ``source_path`` and ``length``, with one listing job per directory level."""
    uri = arrow_uri(spark, directory)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["source_path"].to_pylist():
                if entries := filesystem.get_file_info(fs.FileSelector(root + path)):
                    yield pa.record_batch(
                        {
                            "source_path": [
                                f"{path}/{entry.base_name}" for entry in entries
                            ],
                            "length": [entry.size or 0 for entry in entries],
                            "is_folder": [
                                entry.type == fs.FileType.Directory for entry in entries
                            ],
                        }
                    )

    listings = []
    pending_dirs = literal_rows(spark, [{"source_path": ""}], "source_path string")
    while num_dirs := pending_dirs.count():
        partitioned = pending_dirs.repartition(
            min(num_dirs, spark.sparkContext.defaultParallelism)
        )
        listings.append(
            materialize(
                partitioned.mapInArrow(
                    list_entries, "source_path string, length bigint, is_folder boolean"
                )
            )
        )
        pending_dirs = listings[-1].where("is_folder")
    return reduce(DataFrame.union, listings).where("NOT is_folder").drop("is_folder")


def read_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Read files ending in ``suffix`` as ``source_path`` and ``content`` (null for missing or inaccessible files)."""
    uri = arrow_uri(spark, directory)
    listing = list_files(spark, directory).where(F.col("source_path").endswith(suffix))

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        schema = pa.schema({"source_path": pa.string(), "content": pa.binary()})
        buffer = []
        buffered_bytes = 0
        for path in (
            path for batch in batches for path in batch["source_path"].to_pylist()
        ):
            try:
                with filesystem.open_input_file(root + path) as stream:
                    content = stream.read()
            except (FileNotFoundError, PermissionError):
                content = None
            buffer.append({"source_path": path, "content": content})
            if (buffered_bytes := buffered_bytes + len(content or b"")) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    num_partitions = listing.agg(
        F.ceil(F.sum(F.col("length") + FILE_OPEN_COST_BYTES) / TASK_BYTES)
    ).first()[0]
    return listing.repartition(num_partitions or 1, "source_path").mapInArrow(
        read_contents, "source_path string, content binary"
    )
