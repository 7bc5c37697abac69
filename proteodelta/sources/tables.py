"""Readers for the input tables.

Every reader takes an explicit path (or a directory of tables) and a format,
declares its schema and lets Catalyst push filters and column pruning into
the scan. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proteodelta.functions.numeric import coerce_double
from proteodelta.sources.schemas import ABUNDANCE_RAW, SAMPLE_COLUMNS, TABLE_SCHEMAS

REQUIRED_ABUNDANCE_COLUMNS = ("protein_id", "gene", *SAMPLE_COLUMNS)


class InputValidationError(ValueError):
    """Raised when an input table is empty or lacks required columns."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a directory of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _read_any(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Every CSV column is read as text; types are applied explicitly below.
        # A quote inside a quoted cell is doubled, as spreadsheets write it.
        reader = reader.option("header", "true").option("inferSchema", "false").option("escape", '"')
    return reader.load(path)


def declared_abundance(raw: DataFrame) -> DataFrame:
    """Trim header names, require the gene and sample columns, apply the declared layout.

    Sample cells stay text. Raises :class:`InputValidationError` when a required
    column is missing from the input's own columns.
    """
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    missing = [c for c in REQUIRED_ABUNDANCE_COLUMNS if c not in trimmed.columns]
    if missing:
        raise InputValidationError(f"abundance input lacks required columns: {missing}")
    cols = []
    for field in ABUNDANCE_RAW.fields:
        if field.name in trimmed.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return trimmed.select(*cols)


def validate_abundance(raw: DataFrame) -> DataFrame:
    """``declared_abundance`` of an input that must have at least one row."""
    typed = declared_abundance(raw)
    if typed.isEmpty():
        raise InputValidationError("abundance input has no rows")
    return typed


def read_abundance(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw abundance exports, validated, with sample cells still as text."""
    return validate_abundance(_read_any(spark, path, fmt))


def coerce_samples(df: DataFrame, columns=SAMPLE_COLUMNS) -> DataFrame:
    """Replace text sample cells by doubles under the strict numeric rule."""
    return df.withColumns({c: coerce_double(F.col(c)) for c in columns})


def load_validated(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with the six sample cells coerced to double."""
    return coerce_samples(raw.distinct())
