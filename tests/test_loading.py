"""Tests for loading snapshots, the legacy layout and raw log files."""

import gzip

import pyarrow.parquet as pq
import pytest

from stackwarden.catalog.layout import (
    Layout,
    get_values_with_field_names,
    upgrade_layout,
)
from stackwarden.plans import files, servers, sql
from stackwarden.plans.common import open_catalog
from stackwarden.sources.log_files import read_log_files
from tests.support import (
    collect_sorted_rows,
    read_part_files,
    write_tables,
)


def test_layout_upgrade_assigns_unused_field_ids_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        registry_entry=[(1, "field", "dc", "subject")],
        metadatavalue=[
            (7, 2, 1, 1, "kept"),
            (8, 2, 1, 2, "unregistered"),
            (9, 3, 1, 1, "ignored"),
        ],
        named_resource=[(1, 3, ""), (2, 3, None)],
        eperson=[{"eperson_id": 1, "firstname": "A", "lastname": "B"}],
    )
    upgraded_catalog = open_catalog(spark, data_dir, Layout.LEGACY)
    for catalog in (upgraded_catalog, upgrade_layout(upgraded_catalog)):
        assert collect_sorted_rows(get_values_with_field_names(catalog)) == [
            (2, 1, None, "unregistered"),
            (2, 1, "dc.subject", "kept"),
            (3, 1, "dc.title", ""),
            (7, 1, "eperson.firstname", "A"),
            (7, 1, "eperson.lastname", "B"),
        ]
        assert collect_sorted_rows(catalog.fields, "metadata_field_id") == [
            (1,),
            (3,),
            (4,),
            (5,),
        ]
        assert (
            len(set(collect_sorted_rows(catalog["metadatavalue"], "metadata_value_id")))
            == 5
        )


@pytest.fixture
def log_dir(tmp_path):
    """Write synthetic logs and return their directory and lines, keyed by (host, file name)."""
    lines = [
        "",
        "  padded ",
        "same",
        "same",
        "cr\rinside",
        "é𝛼" * 3000,
        *map(str, range(2000)),
    ]
    lines_by_file = {
        ("web 1+é%", "app.log.2025-01-05"): lines,
        ("web 1+é%", "app.log.2024-12-31"): ["old"],
        ("web-2", "catalina.out-20250105.gz"): ["packed startup load", *lines],
        ("_web", "_app.log"): ["\N{BYTE ORDER MARK}marked"],
        (".web:3", ".app.log 10:00"): ["hidden"],
        ("web-2", "catalina.out"): ["z startup load", "other", "a startup load"],
    }
    for (host, file_name), file_lines in lines_by_file.items():
        data = "".join(f"{line}\n" for line in file_lines).encode()
        path = tmp_path / "logs" / host / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(data) if file_name.endswith(".gz") else data)
    return str(tmp_path / "logs"), lines_by_file


def test_files_are_selected_by_list_pattern_or_month(spark, log_dir):
    def get_file_names(*paths, **filters):
        lines_df = read_log_files(spark, paths, **filters)
        return [
            name
            for (name,) in collect_sorted_rows(
                lines_df.where("line_no = 1"), "file_name"
            )
        ]

    root_dir, _ = log_dir
    assert get_file_names(root_dir, month="2025-01") == [
        "app.log.2025-01-05",
        "catalina.out-20250105.gz",
    ]
    assert get_file_names(root_dir, pattern="app.log*", month="2024-12") == [
        "app.log.2024-12-31"
    ]
    assert get_file_names(*[f"{root_dir}/web-2/catalina.out"] * 2) == ["catalina.out"]


def test_search_reads_plain_and_gzip_files_and_writes_in_log_order(
    spark, log_dir, tmp_path
):
    log_files = [f"{log_dir[0]}/web-2/catalina*"]
    out = str(tmp_path / "out")
    servers.tomcat_startups(spark, "", log_files=log_files, out=out)
    assert (
        read_part_files(out) == "z startup load\na startup load\npacked startup load\n"
    )
