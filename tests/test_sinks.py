"""Test ordered text and CSV output, transactional table updates and scratch storage."""

import csv
import io
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from stackwarden.operators.frames import literal_rows
from stackwarden.sinks.store import Store, Table
from stackwarden.sinks.text import CsvFormat, finalize_part_files, write_csv
from stackwarden.workspace import materialize, scratch_scope, shared_folder
from tests.messy_tables import EDGE_CASE_STRINGS
from tests.support import make_dataframe, collect_sorted_rows, read_part_files

KEYED_TABLE = Table("keyed", "key string, value int", key=("key",))
APPEND_ONLY_TABLE = Table("appended", "key string, value int")


def test_csv_uses_minimal_quoting_and_sorts_nulls_last(scattered, tmp_path):
    rows = [
        (None,),
        (3, True, 'a "b"'),
        (1, False, ""),
        (2, None, " x\\ "),
        (4, True, "\r"),
    ]
    report_df = make_dataframe(scattered, "id int, flag boolean, text string", rows)
    csv_format = CsvFormat(
        ["id"], force_quote=["id"], headings={"text": "Text, as typed"}
    )
    write_csv(report_df, str(tmp_path / "out"), csv_format)
    assert read_part_files(tmp_path / "out") == (
        'id,flag,"Text, as typed"\n"1",f,""\n"2",, x\\ \n"3",t,"a ""b"""\n"4",t,"\r"\n,,\n'
    )


def test_csv_round_trips_across_multiple_part_files(scattered, tmp_path):
    texts = [None, *EDGE_CASE_STRINGS] * 10
    report_df = make_dataframe(
        scattered, "id int, text string", list(enumerate(texts))[::-1]
    )
    write_csv(report_df, str(tmp_path / "out"), CsvFormat(["id"]))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    content = io.StringIO(read_part_files(tmp_path / "out"), newline="")
    assert list(csv.reader(content, quoting=csv.QUOTE_NOTNULL)) == [
        ["id", "text"],
        *([str(row_id), text] for row_id, text in enumerate(texts)),
    ]


def test_empty_report_has_header_and_is_not_overwritten(spark, tmp_path):
    write_csv(literal_rows(spark, "a int, b int"), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(literal_rows(spark, "c int"), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == "a,b\n"


def test_csv_rejects_unknown_force_quote_column(spark, tmp_path):
    with pytest.raises(ValueError, match="typo"):
        write_csv(
            spark.range(1), str(tmp_path / "out"), CsvFormat(force_quote=["typo"])
        )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path), [KEYED_TABLE, APPEND_ONLY_TABLE], fan_in=2)


def write_to_store(store, rows, **options):
    with store.update(**options) as transaction:
        for table in store.tables:
            transaction.write(table, literal_rows(store.spark, table.schema, rows))


def test_upserts_replace_rows_by_key_and_survive_compaction(store):
    batches = [
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3)],
        [("c", 1)],
        [],
        [("c", 2), ("c", 3)],
    ]
    for batch in batches:
        write_to_store(store, batch)
    snapshot = store.current()
    assert len(snapshot.folders) == 2
    assert collect_sorted_rows(snapshot.read(KEYED_TABLE)) == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
        ("c", 3),
    ]
    assert collect_sorted_rows(snapshot.read(APPEND_ONLY_TABLE)) == sorted(
        row for batch in batches for row in batch
    )

    write_to_store(store, [("d", 1)], replace=True)
    assert collect_sorted_rows(store.current().read(APPEND_ONLY_TABLE)) == [("d", 1)]
    assert snapshot.read(KEYED_TABLE).count() == 4
    assert store.needed_folders() == {*snapshot.folders, *store.current().folders}


def test_failed_update_is_not_committed(spark, store):
    with pytest.raises(InterruptedError), store.update() as transaction:
        transaction.write(
            KEYED_TABLE, literal_rows(spark, KEYED_TABLE.schema, [("a", 1)])
        )
        raise InterruptedError
    assert collect_sorted_rows(store.current().read(KEYED_TABLE)) == []
    write_to_store(store, [("b", 2)])
    assert collect_sorted_rows(store.current().read(KEYED_TABLE)) == [("b", 2)]


def test_repeated_version_is_idempotent_and_stale_version_is_rejected(store):
    for version in (0, 0, 1, 1):
        write_to_store(store, [("a", version)], version=version)
    assert collect_sorted_rows(store.current().read(APPEND_ONLY_TABLE)) == [
        ("a", 0),
        ("a", 1),
    ]
    with pytest.raises(ValueError, match="is at version 1"):
        write_to_store(store, [], version=0)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    outer_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_file = create_scratch_file()
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert outer_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_part_file_names_sort_in_partition_order_at_any_count(spark, tmp_path):
    output_dir = tmp_path / "report [1]"
    part_numbers = [0, 10_001, 99_999, 100_000, 999_999, 1_000_000]
    output_dir.mkdir()
    for part_number in part_numbers:
        (output_dir / f"part-{part_number:05d}-a-b-c000.txt").write_text(
            f"{part_number} "
        )
    finalize_part_files(spark, str(output_dir))
    assert list(map(int, read_part_files(output_dir).split())) == part_numbers
    assert (output_dir / "_SUCCESS").exists()
