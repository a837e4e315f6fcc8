"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stackwarden.schemas import SCHEMAS

_SQL_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

_FIELD_NAMES = [
    "dc.title",
    "dc.title.alternative",
    "dcterms.title",
    "dc.contributor.author",
    "dc.contributor.advisor",
    "dc.subject",
    "dc.type",
    "dc.date.accessioned",
    "dc.identifier",
    "dc.relation",
    "dc.relation.uri",
    "dc.relation.isreplacedby",
    "eperson.firstname",
    "eperson.lastname",
]
FIELD_IDS = {name: field_id for field_id, name in enumerate(_FIELD_NAMES, start=1)}

# Make Spark partition small input files by size alone, as it does for large tables.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "400k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.files.minPartitionNum": "1",
}


def make_registry_rows() -> list[tuple]:
    """Build a `registry_entry` row for each field in `FIELD_IDS`."""
    return [
        (field_id, "field", *name.split(".")) for name, field_id in FIELD_IDS.items()
    ]


def values(*rows: tuple) -> list[tuple]:
    """Build `metadatavalue` rows from `(resource type, resource ID, dotted field name, text)`."""
    return [
        (n, resource_type, resource_id, FIELD_IDS[field], text)
        for n, (resource_type, resource_id, field, text) in enumerate(rows)
    ]


def links(**pairs_by_table: Iterable[tuple]) -> list[tuple]:
    """Build `catalog_link` rows from each link table's `(parent, child)` pairs."""
    return [
        (n, table, *pair)
        for table, rows in pairs_by_table.items()
        for n, pair in enumerate(rows, 1)
    ]


def sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples; `schema` is a table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every table to `output_dir` as Parquet; unspecified tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, ())),
            output_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(output_dir)


def write_repetitive_logs(output_dir: Path) -> str:
    """Write 4 MB of synthetic log lines that compress to less than one `SMALL_SPLIT_CONF` split."""
    rows = [(f"web{n % 20}", "app.log", n, "pool is full " * 77) for n in range(4_000)]
    data_dir = write_tables(output_dir)
    log_table = make_arrow_table(SCHEMAS["log_line"], rows + rows[:100])
    pq.write_table(
        log_table,
        output_dir / "log_line.parquet",
        row_group_size=100,
        write_statistics=False,
    )
    return data_dir


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over `data_dir` and return its `(column, Spark type)` pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        types = [_SQL_TYPES[str(sql_type)] for sql_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match regardless of order, with a tolerance for floating-point error."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra_rows = _sort_rows((actual - expected).elements())
    missing_rows = _sort_rows((expected - actual).elements())
    message = f"{len(extra_rows)} surplus: {extra_rows[:3]}; {len(missing_rows)} lacking: {missing_rows[:3]}"
    assert len(extra_rows) == len(missing_rows), message
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}; {message}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a SQL query's result."""
    columns, rows = run_sql(statement, data_dir)
    assert df.dtypes == columns
    assert_same_rows(map(tuple, df.collect()), rows)


@contextmanager
def finished_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stage_list = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return map(stage_list.apply, range(stage_list.size()))

    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    stages = []
    yield stages
    new_stages = takewhile(
        lambda stage: stage.stageId() > previous_stage_id, iter_stages_newest_first()
    )
    stages += [stage for stage in new_stages if stage.numCompleteTasks()]


def get_max_task_shuffle_rows(spark: SparkSession, stages: list) -> int:
    """Return the maximum shuffle records written by any task in stages from `finished_stages`."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        store.taskList(stage.stageId(), stage.attemptId(), 10_000) for stage in stages
    )
    metrics = (
        tasks.apply(n).taskMetrics().get()
        for tasks in task_lists
        for n in range(tasks.size())
    )
    return max(task.shuffleWriteMetrics().recordsWritten() for task in metrics)


def read_part_files(directory: Path | str) -> str:
    """Read and concatenate a directory's part files in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
