"""Readers and writers at the edges of the jobs.

Every read names its schema, so a landed file with an odd or empty body cannot change a
column's type, and Parquet scans get column pruning and filter push-down from Catalyst.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pa_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekit import schemas
from candlekit.config import list_files_in_groups
from candlekit.schemas import StringType, StructField, StructType
from candlekit.sources.versions import hadoop_folder, partition_name, read_partitions, write_partitions


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder holding one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet dataset with a fixed schema, columns in the schema's order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Landed bronze rows: 12 wire columns plus ``file_name`` and ``landed_at``."""
    return read_table(spark, path, schemas.BRONZE)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed exchange responses."""
    return read_table(spark, path, schemas.PAGES)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """Raw ticks."""
    return read_table(spark, path, schemas.TRADES)


def read_markets(spark: SparkSession, path: str) -> DataFrame:
    """The symbol universe."""
    return read_table(spark, path, schemas.MARKETS)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The shared events table."""
    return read_table(spark, path, schemas.EVENTS)


def _with_file_names(raw: DataFrame, folder: str) -> DataFrame:
    """Add each file's path below ``folder``: the folder's own name must not pass for a symbol."""
    hadoop = raw.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(raw.sparkSession.sparkContext._jsc.hadoopConfiguration())
    root = files.makeQualified(hadoop.Path(folder)).toUri().getRawPath().rstrip("/")
    above = rf"^[^:/]+:(//[^/]*)?\Q{root}\E/+"
    return raw.select(
        *schemas.WIRE_FIELDS,
        F.regexp_replace("_metadata.file_path", above, "").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw landed kline files holding only the 12 wire columns, as the loaders upload them.

    Files in subfolders count. A file's path below ``path`` and its modification time become
    ``file_name`` and ``landed_at``.
    """
    reader = spark.read.schema(schemas.WIRE).option("recursiveFileLookup", True)
    return _with_file_names(reader.parquet(path), path)


def stream_landed_files(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """The same as a stream of the files that keep landing in ``path``, for the streaming jobs."""
    list_files_in_groups(spark)
    reader = spark.readStream.schema(schemas.WIRE).option("maxFilesPerTrigger", files_per_batch)
    return _with_file_names(reader.option("recursiveFileLookup", True).parquet(path), path)


def write_landed_files(batches: DataFrame, folder: str) -> None:
    """Write each batch as one file ``{batch}.parquet`` of the 12 wire columns, as the loaders
    upload them, into ``folder``, which must be new. A batch without rows gives no file.

    Most batches hold a single candle, and setting up Spark's own writer for each takes far longer
    than writing it. So the tasks write the files with Arrow, under their final names. A file is
    moved into place whole, so a task that runs again only replaces it by the same rows. Arrow
    must know the store: local and mounted folders, HDFS, S3, Google or Azure storage.
    """
    path, store = hadoop_folder(batches.sparkSession, folder)
    store.mkdirs(path)
    url = re.sub("^file:/+", "file:///", store.makeQualified(path).toUri().toString())
    url = re.sub("^s3[an]:", "s3:", url)

    def write(batch: pa.Table) -> pa.Table:
        files, root = pa_fs.FileSystem.from_uri(url)
        name = f"{batch.column('batch')[0].as_py()}.parquet"
        unfinished = f"{root}/.{uuid.uuid4().hex}-{name}"
        pq.write_table(batch.select(schemas.WIRE_FIELDS).sort_by("open_time"), unfinished, filesystem=files)
        files.move(unfinished, f"{root}/{name}")
        return batch.select(["batch"]).slice(0, 1)

    batches.select("batch", *schemas.WIRE_FIELDS).groupBy("batch").applyInArrow(write, "batch string").count()


def replace_landed_files(landed: DataFrame, fresh: DataFrame) -> DataFrame:
    """All rows of both, where a file of ``fresh`` stands for a landed file of the same name."""
    kept = landed.join(fresh.select("file_name").distinct(), "file_name", "left_anti")
    return kept.select(*landed.columns).unionByName(fresh)


MONTH = "month"


def month_of(ts: str = "open_time"):
    """The ``yyyy-MM`` UTC month of a timestamp column, the time partition of stored series."""
    return F.date_format(F.col(ts), "yyyy-MM")


def _by_month(df: DataFrame) -> DataFrame:
    return (
        df.withColumn(MONTH, month_of())
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, "symbol", "open_time")
    )


def write_series_table(df: DataFrame, path: str) -> None:
    """Replace a stored silver, gold or candle table.

    Rows are stored by month in files of balanced size, each sorted by symbol and open time,
    so a job opens only the months it needs and a symbol filter skips row groups by their
    statistics. A series holds at most 744 rows a month, so folders grow with the number of
    symbols, not with time, and files stay large enough however many symbols there are (a
    folder per symbol and month would leave hundreds of thousands of tiny files).
    """
    write_partitions(_by_month(df), path, [MONTH])


def replace_months(df: DataFrame, path: str) -> None:
    """Replace only the months of a stored series table that ``df`` holds rows for; ``df``
    must hold every row those months keep."""
    write_partitions(_by_month(df), path, [MONTH], keep_others=True)


def months_in(rows: DataFrame) -> list[str]:
    """The months that rows fall in, a few dozen at most, as names for
    :func:`read_series_months`."""
    found = rows.select(month_of().alias(MONTH)).distinct().collect()
    return [partition_name(month=m) for (m,) in found]


def read_series_months(spark: SparkSession, path: str, schema, only: list[str] | None = None) -> DataFrame:
    """A stored series table with its ``month``, or only some of its months; an empty table
    when nothing is stored yet."""
    full = StructType([*schema.fields, StructField(MONTH, StringType())])
    return read_partitions(spark, path, full, only, missing_ok=True)


def read_series_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored silver, gold or candle table back in its declared column order."""
    full = StructType([*schema.fields, StructField(MONTH, StringType())])
    return read_partitions(spark, path, full).select(*schema.fieldNames())
