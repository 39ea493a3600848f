"""Writing result tables.

A table is a folder with one subfolder of Parquet files per run that changed
it.  A run that finds nothing new leaves no files, so running a job again over
the same input keeps the folder as it is, and any Parquet reader gets each row
once.

A run never touches the files of another.  Once results have changed, the
current table is the last run, or, for a table kept by partition, the last run
of each partition: ``read_written`` reads that.  Older runs stay until whoever
owns the folder removes them.  A run that dies half-way leaves only a hidden
folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import shared_dir

RUN = "run"


def output_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Default location of a job's tables.

    ``quarry.output.dir`` in the session conf wins; otherwise tables go under
    the shared folder.  A short digest of the input folder keeps the tables of
    different inputs apart.
    """
    base = spark.conf.get("quarry.output.dir", None) or (shared_dir(spark) + "/tables")
    tag = hashlib.sha1((data_dir or "").encode()).hexdigest()[:10]
    return f"{base.rstrip('/')}/{job}/{tag}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def subfolders(spark: SparkSession, root: str, kind: str, finished: bool = False) -> list[tuple[str, str]]:
    """(value, path) of the folders ``<kind>=<value>`` in ``root``, by value; on request only those whose write finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in (fs.listStatus(top) if fs.exists(top) else []) if s.getPath().getName().startswith(f"{kind}=")]
    return sorted((p.getName().partition("=")[2], p.toString()) for p in found if not finished or fs.exists(path(p, "_SUCCESS")))


def _fingerprint(columns: T.StructType) -> list[Column]:
    """Aggregates that tell tables apart, whatever the order of their rows.

    Doubles count to seven digits, as the last ones of a sum differ from run to run.
    """
    row = F.xxhash64(*(F.col(f"`{c.name}`").cast("float") if c.dataType == T.DoubleType() else F.col(f"`{c.name}`") for c in columns))
    return [F.count("*").alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("sum"), F.bit_xor(row).alias("mixed")]


def _name(values: tuple) -> str:
    return hashlib.sha1(repr(tuple(values)).encode()).hexdigest()[:16]


def write_table(df: DataFrame, path: str, partition_by: str | None = None, keep_other_partitions: bool = False) -> DataFrame:
    """Write ``df`` as a new run of the table at ``path``, unless it holds the same rows, and return the table as it now stands.

    With ``keep_other_partitions`` the run replaces only the values of
    ``partition_by`` that it holds.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    kept_by = partition_by if keep_other_partitions else None
    if partition_by:
        # Rebalance: adaptive execution sizes the write tasks per partition
        # value, splitting a large day and merging small ones, so each
        # partition folder gets a few right-sized files.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    new = f"{path}/_writing-{uuid.uuid4().hex}"
    writer.parquet(new)
    written = spark.read.schema(df.schema).parquet(new)
    name = _name(written.agg(*_fingerprint(df.schema)).first())

    if kept_by:
        parts = written.select(partition_by).distinct()
        now = read_written(spark, path, df.schema, kept_by).join(parts, partition_by, "left_semi")
        same, name = _name(now.agg(*_fingerprint(df.schema)).first()) == name, "part"
    else:
        runs = subfolders(spark, path, RUN, finished=True)
        same = bool(runs) and runs[-1][0].endswith(f"-{name}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = folder(new).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if same:
        fs.delete(folder(new), True)  # made by this call, and not needed
    elif not fs.rename(folder(new), folder(f"{path}/{RUN}={time.time_ns():020d}-{name}")):
        raise OSError(f"{new} could not be published")
    return read_written(spark, path, df.schema, kept_by)


def read_written(spark: SparkSession, path: str, schema: T.StructType, kept_by: str | None = None) -> DataFrame:
    """The current rows of a table that ``write_table`` keeps; ``kept_by`` names the partitions that runs replace one by one."""
    runs = [folder for _, folder in subfolders(spark, path, RUN, finished=True)]
    if kept_by:
        latest = {value: folder for run in runs for value, folder in subfolders(spark, run, kept_by)}
        folders = list(latest.values())
    else:
        folders = runs[-1:]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    return (reader.option("basePath", path) if kept_by else reader).parquet(*folders).select(*schema.names)
