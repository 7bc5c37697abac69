"""Result tables that are written once and read back.

Results are stored as Parquet by default or as headed CSV. CSV holds neither
lists nor types: list columns are joined with ';' there, and the columns' types
are kept in a small file beside the rows, so that a table reads back as written,
but for empty text, which is an empty field like NULL and reads back as NULL.
A table whose folder already holds a complete write is not computed again,
which makes a job of many tables restartable after a stop.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proteodelta.sources import storage

# Text is kept as it is: without these settings CSV loses spaces at both ends.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# Names that start with an underscore are not read as rows.
SCHEMA_FILE = "_columns.json"


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Lists as text, joined with ';'."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.transform(F.col(field.name), lambda x: x.cast("string")), ";").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what an unfinished write left there."""
    if fmt == "csv":
        flat = flatten_for_csv(df)
        flat.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        storage.write_text(df.sparkSession, f"{path}/{SCHEMA_FILE}", flat.schema.json())
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table written by :func:`write_table`."""
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    schema = T.StructType.fromJson(json.loads(storage.read_text(spark, f"{path}/{SCHEMA_FILE}")))
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame], fmt: str = "parquet") -> DataFrame:
    """The table at ``path``; ``build`` is called, and its rows written, only if no complete table is there."""
    last_file = f"{path}/{SCHEMA_FILE if fmt == 'csv' else '_SUCCESS'}"
    if not storage.path_exists(spark, last_file):
        write_table(build(), path, fmt)
    return read_written(spark, path, fmt)
