"""Helpers for building test data, comparing results and injecting job failures."""

from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.expected_sql import expected_sql
from smeltery.schemas import DATASET
from smeltery.sources.files import Folder


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write the rows as a Parquet dataset and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in DATASET.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_feed_folder(folder: Path, without: str | None = None) -> str:
    """Write the six feed files, except ``without``, each with one valid synthetic row."""
    lines = {
        "crm/cust_info.csv": "1,KU1,Ann,Lee,S,F,2024-01-01",
        "crm/prd_info.csv": "1,AB-CD-P1,Tent,3,M,2023-01-01,",
        "crm/sales_details.csv": "SO1,P1,1,20240105,20240106,20240110,10,2,5",
        "erp/CUST_AZ12.csv": "NASKU1,1980-05-06,Female",
        "erp/LOC_A101.csv": "KU-1,DE",
        "erp/PX_CAT_G1V2.csv": "AB_CD,Camping,Tents,No",
    }
    for name in lines.keys() - {without}:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(f"header\n{lines[name]}\n")
    return str(folder)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_dataset_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(f"{data_dir}/{table}.parquet"))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to 12 significant digits."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def query_dataset(data_dir: str, sql: str, *query_names: str) -> pa.Table:
    """Run ``sql`` in DuckDB over a dataset's tables and the named reference queries' results."""
    with duckdb.connect() as conn:
        for name in DATASET:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name in query_names:
            conn.execute(f"CREATE TABLE {name} AS {expected_sql(name)}")
        return conn.sql(sql).to_arrow_table()


def query_expected(data_dir: str, query_name: str) -> pa.Table:
    return query_dataset(data_dir, expected_sql(query_name))


def assert_matches(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def run_with_commit_failures(job: Callable[[], object]) -> None:
    """Retry ``job`` until it succeeds, injecting one commit failure per table.

    Each table's first commit attempt fails after its data has been written.
    """
    create_text = Folder.create_text
    failed_paths = set()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path not in failed_paths:
            failed_paths.add(folder.path)
            raise OSError("stopped by the test")
        create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        for attempt in count():
            try:
                job()
            except Exception as exc:
                if "stopped by the test" not in str(exc):
                    raise
            else:
                assert attempt > 0, "the job never committed anything"
                return
