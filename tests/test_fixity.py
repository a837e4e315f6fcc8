"""Tests for the checksum audit's reports and run summary, using synthetic asset files."""

import hashlib

import pytest
from pyspark.errors import AnalysisException

from stackwarden.plans import files
from stackwarden.sources.asset_files import ChecksumAlgorithm
from tests.support import collect_sorted_rows, read_part_files, write_tables

HEADER = "bitstream_id,deleted,store_path,expected_checksum,actual_checksum,status"


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def summary(out) -> dict[str, str]:
    rows = (
        line.split(",") for line in read_part_files(out / "summary").splitlines()[1:]
    )
    return {step: result for _, step, result, _ in rows}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        bitstream=[(1, False, 1, 1, md5(b"a"), "x"), (2, True, 1, 1, md5(b"b"), "x")],
        asset_file=[("x", b"a")],
    )


def test_verifies_store_directory_in_place(spark, tmp_path):
    stored_files = {
        "a/intact.gz": b"abc",
        "a/empty": b"",
        "_hidden": b"h",
        "cut": b"ab",
        "../out": b"o",
    }
    for path, content in stored_files.items():
        (tmp_path / "store" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "store" / path).write_bytes(content)
    expected_files = {
        **stored_files,
        "cut": b"abc",
        "gone": b"g",
        "a": b"",
        "cut/below": b"",
        None: b"",
    }
    records = [
        {"bitstream_id": n, "store_path": path, "checksum": md5(content).upper()}
        for n, (path, content) in enumerate(expected_files.items())
    ]
    data_dir = write_tables(tmp_path / "tables", bitstream=records)
    audit_df = files.fixity_audit(spark, data_dir, store_dir=str(tmp_path / "store"))
    assert dict(collect_sorted_rows(audit_df, "store_path", "status")) == {
        **dict.fromkeys(["a/intact.gz", "a/empty", "_hidden"], "ok"),
        "cut": "changed",
        **dict.fromkeys(["../out", "gone", "a", "cut/below", None], "missing"),
    }


def test_table_and_directory_sources_support_sha256(spark, tmp_path):
    (tmp_path / "x").write_bytes(b"a")
    records = [(1, False, 1, 1, hashlib.sha256(b"a").hexdigest(), "x")]
    data_dir = write_tables(
        tmp_path / "tables", bitstream=records, asset_file=[("x", b"a")]
    )
    for store_dir in (None, str(tmp_path)):
        options = {"store_dir": store_dir, "algorithm": ChecksumAlgorithm.SHA256}
        assert files.fixity_audit(spark, data_dir, **options).first().status == "ok"


def test_each_report_is_written_even_if_empty(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    files.fixity_audit(spark, data_dir, combined=True, out=str(out))
    changed_lines = [HEADER, f"2,t,x,{md5(b'b')},{md5(b'a')},changed"]
    assert read_part_files(out / "changed").splitlines() == changed_lines
    assert read_part_files(out / "missing").splitlines() == [HEADER]
    assert read_part_files(out / "combined").splitlines() == changed_lines
    steps = ["verify", "changed", "missing", "combined"]
    assert summary(out) == dict.fromkeys(steps, "SuccessfullyCompleted")


def test_reports_are_skipped_when_verify_step_fails(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(NotADirectoryError):
        files.fixity_audit(
            spark, data_dir, store_dir=str(tmp_path / "unmounted"), out=str(out)
        )
    assert [subdir.name for subdir in out.iterdir()] == ["summary"]
    assert list(summary(out).values()) == ["FailErrorCode", "DidNotRun", "DidNotRun"]


def test_failed_report_does_not_block_other_reports(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    (out / "changed").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        files.fixity_audit(spark, data_dir, out=str(out))
    assert summary(out) == {
        "verify": "SuccessfullyCompleted",
        "changed": "FailErrorCode",
        "missing": "SuccessfullyCompleted",
    }
