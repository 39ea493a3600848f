"""Reading the corpus tables, and mapping their texts through Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import bytetext


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of ``documents``, ``benchmark``, ``labels`` as stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_texts(docs: DataFrame, find: Callable[[pa.Array], list[pa.Array]], result: str,
              keep: list[str] | None = None) -> DataFrame:
    """Apply ``find`` to the ``text`` column and return (row, found), one row per row of ``docs``.

    ``row`` is a struct of the columns in ``keep`` (all of ``docs`` by default), so
    that no column of ``docs`` can clash with a result.  ``found`` is a struct with
    the fields of the DDL string ``result``.  ``find`` gets a group of texts of
    about a megabyte, or one longer text, and returns one Arrow array per field.
    """
    keep = docs.columns if keep is None else keep
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
                       *([] if "text" in keep else [F.col("text").cast("string").alias("text")]))
    fields = T._parse_datatype_string(result)
    schema = T.StructType([rows.schema["row"], T.StructField("found", fields)])
    names = fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("row").field("text") if "text" in keep else batch.column("text")
            _, offsets = bytetext.utf8(text)
            for first, last in bytetext.groups(offsets):
                found = pa.StructArray.from_arrays(find(text.slice(first, last - first)), names)
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, last - first), found], ["row", "found"])

    return rows.mapInArrow(run, schema)
