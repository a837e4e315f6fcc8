"""Sorted text output, written in parallel.

Each writer creates a new folder and fails if it already exists. Concatenating the part files in
name order gives the complete output.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    spark_partition_id,
    when,
)

from stackwarden.functions.csv import csv_record, escape_csv_text
from stackwarden.operators.frames import literal_rows, union_by_name
from stackwarden.workspace import hadoop_path, move_file

NOTICE_COLUMNS = ("notice_id", "subject", "position", "text")


@dataclass(frozen=True)
class CsvFormat:
    """CSV output options for a report. Sorts are ascending, by code point, with nulls last.

    The remaining columns break ties in `order_by`, unless `is_unique` marks it as a unique key.
    """

    order_by: Sequence[str] = ()
    is_unique: bool = False
    force_quote: Sequence[str] = ()
    omit: Sequence[str] = ()
    headings: Mapping[str, str] = field(default_factory=dict)


def write_lines(
    df: DataFrame, path: str, line: Column | str, order_by: Sequence[str]
) -> None:
    """Write one `line` per row as UTF-8 text, sorted by `order_by` with nulls last."""
    sort_keys = [asc_nulls_last(column) for column in dict.fromkeys(order_by)]
    # Salt the sort with the source partition ID so a skewed key can be split across tasks.
    salted = df.withColumn("_origin", spark_partition_id())
    writer = (
        salted.orderBy(*sort_keys, "_origin")
        .select(line)
        .write.option("maxRecordsPerFile", 0)
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(path)
    finalize_part_files(df.sparkSession, path)


def finalize_part_files(spark: SparkSession, path: str) -> None:
    """Rename part files so name order matches partition order, and only then write `_SUCCESS`.

    Spark pads part numbers to five digits. Longer numbers get one 'x' prefix per extra digit.
    """
    escaped_path = re.sub(r"[\\*?[\]{}]", r"\\\g<0>", path)
    file_system, overflow_glob = hadoop_path(
        spark, f"{escaped_path}/part-{'[0-9]' * 6}*"
    )
    for status in file_system.globStatus(overflow_glob) or ():
        _, number, rest = status.getPath().getName().split("-", 2)
        prefix = "x" * (len(number) - 5)
        move_file(
            spark,
            f"{path}/part-{number}-{rest}",
            f"{path}/part-{prefix}{number}-{rest}",
        )
    file_system.create(hadoop_path(spark, f"{path}/_SUCCESS")[1]).close()


def write_csv(
    report: DataFrame, path: str, csv_format: CsvFormat = CsvFormat()
) -> None:
    """Write a report as CSV with one header line."""
    schema = report.drop(*csv_format.omit).schema
    headers = [
        escape_csv_text(lit(csv_format.headings.get(name, name)))
        for name in schema.names
    ]
    record = csv_record(schema, csv_format.force_quote)
    line = when(col("_header"), concat_ws(",", *headers)).otherwise(record)
    header_df = literal_rows(report.sparkSession, "_header boolean", [(True,)])
    order_by = [
        "_header",
        *csv_format.order_by,
        *(() if csv_format.is_unique else schema.names),
    ]
    write_lines(union_by_name([report, header_df]), path, line, order_by)


def write_notices(entries: DataFrame, path: str) -> None:
    """Write entries with the `NOTICE_COLUMNS` as one block of text per notice.

    Each block is a 'Subject:' line followed by indented entries ordered by position. Blocks are
    built by sorting, so a notice is never aggregated into a single value, however long it is.
    """
    df = union_by_name(
        [entries.select("notice_id", "subject").distinct(), entries.drop("subject")]
    )
    line = coalesce(concat(lit("Subject: "), "subject"), concat(lit("  "), "text"))
    write_lines(df, path, line, NOTICE_COLUMNS)
