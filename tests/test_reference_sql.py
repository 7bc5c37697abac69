"""Every job with a reference SQL file returns the same rows as DuckDB running it."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from proteodelta.plans import jobs
from tests.compare import assert_same_rows, rows_of

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
TABLES = ("abundance", "studies", "proteins", "protein_links", "pathways", "term_reports")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_reference_sql(spark, data_root, sql_file, scale):
    folder = f"{data_root}/{scale}"
    result = getattr(jobs, sql_file.stem)(spark, folder)
    con = duck(folder)
    expected = con.execute(sql_file.read_text()).df()
    assert list(expected.columns) == result.columns, f"columns {result.columns} vs {list(expected.columns)}"
    actual = rows_of(result.toPandas(), result.columns)
    assert_same_rows(actual, rows_of(expected, expected.columns), sql_file.stem)
