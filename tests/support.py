"""Helpers for building small inputs and comparing results."""

import math
import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark import build_session
from tidemark.sources.landing import SCHEMAS

NAN = float("nan")

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def create_spark_session():
    """Create a local session in a time zone with DST; results must not depend on the zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, so tune for startup time rather than peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn256m"
        ),
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "1",
    }
    spark = build_session("tidemark-tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_folder(name):
    """Return the path of the named sample landing folder."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _coerce_value(value, kind):
    if value is None:
        return None
    if pa.types.is_timestamp(kind) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if pa.types.is_date(kind) and isinstance(value, str):
        return date.fromisoformat(value)
    return Decimal(str(value)) if pa.types.is_decimal(kind) else value


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or partial dicts; dates and timestamps may be strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_df(spark, schema, rows):
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a landing table name."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_landing_table(folder, name, rows):
    """Append ``rows`` (Python rows or an Arrow table) to a landing table as a new Parquet file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows)
    # Skip Parquet statistics: they exclude NaN, so DuckDB would assume the file has no NaNs.
    name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, table_dir / name, write_statistics=False)


def _normalize_value(value):
    return str(value) if isinstance(value, date) else value


def _sort_key(row):
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return repr(exact_values), rounded_floats


def rows_of(df, *columns):
    """Collect rows as tuples, sorted nulls first, with dates and timestamps as strings."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(map(_normalize_value, row)) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, int | float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in a landing folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result, sql, folder):
    """Assert that ``result`` has the schema and rows of ``sql`` run in DuckDB on ``folder``."""
    with connect_duckdb(folder) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(zip(*result.toArrow().to_pydict().values()), expected)


def get_physical_plan(df):
    """Return the physical plan as a string; after an action, this is the final executed plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"\n\+- == Initial Plan ==", plan)[0]


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]


@contextmanager
def side_by_side(request, work):
    """Submit ``work`` for each selected test using the calling fixture; yield futures by test name.

    A small Spark job leaves most cores idle, so running several concurrently is much faster.
    """
    module_items = (item for item in request.session.items if item.path == request.path)
    selected_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(work, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)
