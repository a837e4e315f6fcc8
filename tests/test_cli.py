"""Tests for the command-line interface."""

from datetime import datetime, timedelta

import pytest

from stackwarden.catalog.layout import Layout
from stackwarden.cli import get_all_jobs, build_parser, main
from stackwarden.codes import ResourceType
from tests.support import sample_dir, read_part_files


def parse(command: str):
    return build_parser().parse_args(command.split())


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in get_all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.run.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    list_args = parse(
        "metadata_lists d --fields a=dc.title,b=dc.type --resource-type collection"
    )
    assert list_args.fields == {"a": "dc.title", "b": "dc.type"}
    assert list_args.resource_type is ResourceType.COLLECTION
    stats_args = parse("repository_stats d --as-of 2020-02-03 --layout legacy")
    assert (stats_args.as_of, stats_args.layout, stats_args.year) == (
        datetime(2020, 2, 3),
        Layout.LEGACY,
        None,
    )
    assert parse("connection_alerts d --other-services 1 2").other_services == [1, 2]
    assert parse("person_names d --no-require-both").require_both is False


def test_as_of_defaults_to_now():
    assert datetime.now() - parse("repository_stats d").as_of < timedelta(minutes=1)


@pytest.mark.parametrize(
    "command",
    [
        "collection_export d",
        "group_authorizations d",
        "user_session_stream d",
        "repository_stats d --layout unheard-of",
    ],
)
def test_missing_or_invalid_arguments_are_rejected(command):
    with pytest.raises(SystemExit, match="2"):
        parse(command)


def test_job_output_is_written_saved_or_printed(spark, tmp_path, capsys):
    data_dir = sample_dir("sf0.001")
    main(["format_report", data_dir, "--out", str(tmp_path / "csv")])
    assert read_part_files(tmp_path / "csv").startswith("Name,Extensions,")
    main(["published_items", data_dir, "--save", str(tmp_path / "items")])
    assert spark.read.parquet(str(tmp_path / "items")).count() > 0
    main(["published_items", data_dir])
    assert "owning_collection" in capsys.readouterr().out
