"""Test data builders and helpers for comparing Spark results with DuckDB reference queries."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.schemas import READING
from roomtide.sources.catalog import TABLES, table_path

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return ``START`` (a Monday at midnight UTC) plus the given offset."""
    return START + timedelta(**offset)


def make_wire_record(event_time: datetime = START, **fields) -> dict:
    """Build a valid wire record, overriding defaults with ``fields``."""
    defaults = {
        "timestamp": event_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "device_id": "sensor-001",
        "building": "A",
        "floor": 1,
        "type": "temperature",
        "value": 21.5,
        "unit": "°C",
    }
    return defaults | fields


def make_reading(event_time: datetime, value: float, **fields) -> dict:
    return make_wire_record(event_time, value=float(value), **fields) | {
        "event_time": event_time
    }


def message(
    offset: int, payload: dict | bytes | None, sent: datetime = START, **fields
) -> dict:
    """Build a message envelope for the sensor topic, overriding defaults with ``fields``."""
    envelope = {
        "key": b"sensor-001",
        "value": json.dumps(payload).encode() if isinstance(payload, dict) else payload,
        "topic": "sensor_data",
        "partition": 0,
        "offset": offset,
        "timestamp": sent,
    }
    return envelope | fields


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str = READING
):
    """Build a DataFrame from ``rows``. Extra fields are ignored and missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    directory: Path, rows: Iterable[dict], schema: StructType
) -> Path:
    """Atomically add a Parquet file containing ``rows`` to ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"part-{len(list(directory.iterdir())):04}.parquet"
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    return temp_path.rename(path)


def make_data_dir(directory: Path, **tables: Iterable[dict]) -> str:
    """Create a data directory with the given rows per table; all other tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema),
            table_path(str(directory), name),
        )
    return str(directory)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, excluded_columns: Sequence[str] = ()
) -> None:
    """Compare schema and rows with ``sql``. ``excluded_columns`` only need to be non-null."""
    actual, expected = df.toArrow(), run_sql(sql, data_dir)
    assert all(actual[name].null_count == 0 for name in excluded_columns)
    actual, expected = _cast_timestamps_to_utc(
        actual.drop_columns(list(excluded_columns))
    ), _cast_timestamps_to_utc(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink write."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession):
    """Yield a counter that is populated with the block's Spark stage metrics on exit.

    ``rows`` and ``bytes`` measure shuffle writes; ``scanned`` counts rows read from files.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark may evict a skipped stage from the status store at any time.
        with suppress(Py4JJavaError):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(scanned=stage.inputRecords())
    assert metrics["rows"]


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    dtypes = [
        utc_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (column.to_pylist() for column in _cast_timestamps_to_utc(table).columns)
    return list(zip(*columns, strict=True))


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so rounding error cannot reorder rows."""
    exact_keys = [
        (0, 0) if v is None else (1, 0) if isinstance(v, float) else (1, v) for v in row
    ]
    float_keys = [
        (1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)
    ]
    return (*exact_keys, *float_keys)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
