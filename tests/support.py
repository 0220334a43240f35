"""Shared test helpers for locating test data, building tables and comparing results."""

import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout, suppress
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from priceband.schema import PRICES

TABLES = (
    "price_history",
    "scoring_rows",
    "price_updates",
    "member_forecasts",
    "draft_intervals",
    "history_files",
    "scoring_files",
)

NAN, INF = float("nan"), float("inf")


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_arrow(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_valid_price_history(data_dir: str) -> pd.DataFrame:
    """Return the history rows where both prices are finite, indexed and sorted by ``row_id``."""
    history = (
        read_arrow(data_dir, "price_history")
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    return history[np.isfinite(history[list(PRICES)]).all(axis=1)]


def write_rows(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write ``rows`` to Parquet as the table ``name``, filling omitted columns with null."""
    schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), data_dir / f"{name}.parquet"
    )


def to_indexed_pandas(df: DataFrame, *key_cols: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by ``key_cols`` (default ``row_id``), which must form a unique key."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(
        list(key_cols or ["row_id"]), verify_integrity=True
    ).sort_index()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            if os.path.exists(f"{data_dir}/{name}.parquet"):
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert len(tables[0]) == len(tables[1])
    sortable_fields = [
        field for field in tables[0].schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    actual_table, expected_table = (
        t.sort_by([(field.name, "ascending") for field in sort_fields]) for t in tables
    )
    for name in actual_table.column_names:
        assert (
            pa.types.is_list(actual_table[name].type)
            or actual_table[name].type == expected_table[name].type
        ), name
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert (
                actual_table[name].to_pylist() == expected_table[name].to_pylist()
            ), name


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def shuffle_sizes(spark: SparkSession):
    """Yield a list that is filled on exit with the size of each shuffle file a local session wrote in the block."""
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        size_by_path = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                size_by_path[path] = path.stat().st_size
        return size_by_path

    existing_files = get_shuffle_file_sizes()
    sizes = []
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    ):
        yield sizes
    sizes += [
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class StreamSimulator:
    """Simulate a file stream: ``streaming_tables`` are written in batches, all other tables in full up front."""

    def __init__(
        self,
        source_dir: str,
        output_dir: Path,
        streaming_tables: Sequence[str],
        n_batches: int,
        order_by: str | None = None,
    ):
        self._pending = []
        for name in TABLES:
            if name not in streaming_tables:
                pq.write_table(
                    read_arrow(source_dir, name), output_dir / f"{name}.parquet"
                )
        for batch_id in range(n_batches):
            batch_files = {}
            for name in streaming_tables:
                table = read_arrow(source_dir, name)
                table = table.sort_by(order_by) if order_by else table
                row_indices = np.array_split(np.arange(len(table)), n_batches)[batch_id]
                batch_files[
                    output_dir / f"{name}.parquet" / f"part-{batch_id}.parquet"
                ] = table.take(row_indices)
            self._pending.append(batch_files)

    def deliver(self) -> bool:
        """Write the next batch of each streaming table. Return False if no batches remain."""
        if not self._pending:
            return False
        for path, batch in self._pending.pop(0).items():
            path.parent.mkdir(exist_ok=True)
            pq.write_table(batch, path)
        return True
