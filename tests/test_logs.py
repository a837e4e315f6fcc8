"""Tests for log searches and traces, using synthetic log lines."""

import time
from datetime import datetime

import pytest

from stackwarden.functions.times import application_time, container_time
from stackwarden.logs.activity import activity_events
from stackwarden.logs.lifecycle import lifecycle_events
from stackwarden.logs.servers import is_container_startup
from stackwarden.logs.templates import discover_templates
from stackwarden.plans import activity, files, servers
from stackwarden.workspace import settings
from tests.support import (
    SMALL_SPLIT_CONF,
    finished_stages,
    make_dataframe,
    links,
    get_max_task_shuffle_rows,
    collect_sorted_rows,
    read_part_files,
    write_repetitive_logs,
    write_tables,
)

LOG_PREFIX = "2025-01-05 10:11:12,345 INFO  "

FILE_HISTORY = [
    "remove_bitstream:bundle_id=9,bitstream_id=0",
    "remove_bitstream:bundle_id=10,bitstream_id=0",
    "add_bundle:item_id=99,bundle_id=10",
    "remove_bundle:item_id=100,bundle_id=10",
    "add_bitstream:bundle_id=19,bitstream_id=2",
    "add_bitstream:bundle_id=20,bitstream_id=2",
    "update_bitstream:bitstream_id=2",
    "update_bitstream:bitstream_id=3",
    "set_logo:collection_id=2,logo_bitstream_id=3",
    "set_logo:collection_id=1,logo_bitstream_id=4",
    "delete_bitstream:bitstream_id=4",
    "remove_bitstream:bundle_id=50,bitstream_id=55",
    "remove_bitstream:bundle_id=60,bitstream_id=6",
]


def make_log_rows(file_name, lines, host="web"):
    return [
        (host, file_name, line_no, line) for line_no, line in enumerate(lines, start=1)
    ]


@pytest.fixture
def history_dir(tmp_path):
    return write_tables(
        tmp_path / "history",
        log_line=make_log_rows(
            "app.log.2025-01-05",
            [f"{LOG_PREFIX}a @ b:{action}" for action in FILE_HISTORY],
        ),
        catalog_link=links(item2bundle=[(7, 10), (200, 20), (600, 60), (600, 60)]),
        handle=[("1/100", 2, 100), ("1/200", 3, 200)],
    )


@pytest.mark.parametrize(
    "parse, times",
    [
        (
            application_time,
            {
                "2024-02-29 23:59:59,1": datetime(2024, 2, 29, 23, 59, 59),
                "2025-02-29 00:00:00": None,
                "2025-01-05 10:11:60": None,
                "2025-1-5 10:11:12,34": None,
                "0000-01-05 10:11:12": None,
                "2025-01-05 10:11": None,
            },
        ),
        (
            container_time,
            {
                "Jan 05, 2025 12:00:01 AM x": datetime(2025, 1, 5, 0, 0, 1),
                "Dec 05, 2025 12:00:01 PM x": datetime(2025, 12, 5, 12, 0, 1),
                "Jan 05, 2025 1:02:03 PM x": datetime(2025, 1, 5, 13, 2, 3),
                "Jan 05, 2025 1:02:03 PMx": None,
                "Jan 5, 2025 1:02:03 PM x": None,
                "Jan 05, 2025 0:02:03 AM x": None,
            },
        ),
    ],
)
def test_parses_only_valid_timestamps_in_exact_format(spark, parse, times):
    lines_df = make_dataframe(spark, "line string", [(line,) for line in times])
    assert dict(lines_df.select("line", parse("line")).collect()) == times


def test_monthly_report_filters_by_file_name_and_preserves_log_order(spark, tmp_path):
    login_template = LOG_PREFIX + "PasswordServlet @ {}:session_id=1:login:"
    data_dir = write_tables(
        tmp_path,
        log_line=[
            *make_log_rows(
                "app.log.2025-02-02", [login_template.format("third")], host="a"
            ),
            *make_log_rows(
                "app.log.2025-02-01",
                [login_template.format("zed"), "PasswordServlet:login:"],
            ),
            *make_log_rows("app.log.2025-01-31", [login_template.format("last month")]),
        ],
    )
    out = tmp_path / "out"
    options = {"kinds": ["login"], "as_of": datetime(2025, 2, 9), "out": str(out)}
    activity.monthly_activity_report(spark, data_dir, **options)
    assert [subdir.name for subdir in out.iterdir()] == ["login"]
    assert read_part_files(out / "login").splitlines() == [
        "2025-01-05 10:11:12 login zed",
        "PasswordServlet:login:",
        "2025-01-05 10:11:12 login third",
    ]


def test_extracts_last_valid_username_from_very_long_lines(spark):
    login = f"{LOG_PREFIX}PasswordServlet:login:"
    suffix = " @ word" * 100_000
    lines = [f"{login} @ a @ b:session_id=1:session_id=2{suffix}", login + suffix]
    events_df = activity_events(
        make_dataframe(spark, "log_line", make_log_rows("app.log", lines))
    )
    assert collect_sorted_rows(events_df, "line_no", "username") == [
        (1, "b:session_id=1"),
        (2, None),
    ]


def test_rejects_unknown_activity_kind(spark, history_dir):
    with pytest.raises(ValueError, match="logout"):
        activity.monthly_activity_report(spark, history_dir, kinds=["login", "logout"])


def test_handle_startups_are_written_sorted_with_duplicates(spark, tmp_path):
    lines = ["b @ Loading x", "B @ Loading x", "b @ Loading x", "a @ loading x"]
    data_dir = write_tables(
        tmp_path, log_line=make_log_rows("handle-plugin.log", lines)
    )
    servers.handle_startups(spark, data_dir, out=str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out").splitlines() == sorted(lines[:3])


def test_trace_bitstreams_classifies_each_outcome(spark, history_dir):
    traces_df = files.trace_bitstreams(
        spark, history_dir, ids=list("0234566"), url_prefix="x:"
    )
    assert collect_sorted_rows(traces_df) == [
        (0, "removed", 10, 100, "log", "1/100", "x:1/100"),
        (2, "updated", 20, 200, "catalog", None, None),
        (3, "updated_no_bundle", None, None, None, None, None),
        (4, "logo", None, None, None, None, None),
        (5, "not_found", None, None, None, None, None),
        (6, "no_item", 60, None, None, None, None),
    ]


@pytest.mark.parametrize("bad_id", ["1.5", "-1", "7x", "", None])
def test_trace_bitstreams_rejects_invalid_ids(spark, history_dir, tmp_path, bad_id):
    ids_table = str(tmp_path / "ids")
    make_dataframe(spark, "bitstream_id string", [("1",), (bad_id,)]).write.parquet(
        ids_table
    )
    with pytest.raises(ValueError, match="whole numbers"):
        files.trace_bitstreams(spark, history_dir, ids_table=ids_table)


def test_event_load_is_idempotent_and_traces_read_stored_events(
    spark, history_dir, tmp_path
):
    events_dir = str(tmp_path / "events")
    for _ in range(2):
        assert files.lifecycle_events(
            spark, history_dir, out=events_dir
        ).count() == len(FILE_HISTORY)
    empty_dir = write_tables(tmp_path / "empty")
    evidence_df = files.trace_evidence(
        spark, empty_dir, ids=list("024"), events_dir=events_dir
    )
    assert collect_sorted_rows(evidence_df, "line_no", "evidence") == [
        (1, "removal"),
        (2, "removal"),
        (4, "bundle"),
        (6, "link"),
        (7, "update"),
        (10, "logo"),
        (11, "deletion"),
    ]
    with pytest.raises(FileNotFoundError):
        files.trace_evidence(spark, history_dir, events_dir=empty_dir)


def test_template_discovery_masks_variable_tokens_and_flags_rare_or_new_templates(
    spark,
):
    def make_log_line(day, message):
        return f"2025-01-{day:02d} 10:11:12,345 {message}"

    queues = ["red", "green", "blue", "grey"]
    lines = [
        *(
            make_log_line(1 + n % 20, f"queue {queues[n % 4]} took {n} ms")
            for n in range(100)
        ),
        *(
            make_log_line(1 + n, f"View @ u{n}@x.example:session_id=S{n}:file=/a/{n}")
            for n in range(20)
        ),
        make_log_line(3, "View @ anonymous:session_id=T:file=/b"),
        *[make_log_line(19, "pool is empty")] * 5,
        make_log_line(2, "disk on fire"),
        make_log_line(2, "Auth:failed_login:"),
    ]
    log_rows = make_log_rows("app.log.2025-01-20", lines)
    templates_df = discover_templates(
        make_dataframe(spark, "log_line", log_rows * 2), 4, rare_share=0.02, new_days=3
    )
    assert collect_sorted_rows(
        templates_df,
        "template",
        "lines",
        "is_rare",
        "is_new",
        "needs_review",
        "line_no",
    ) == [
        ("<*> Auth:failed_login:", 1, True, False, False, 128),
        ("<*> View @ <*>:session_id=<*>:file=<*>", 21, False, False, False, 101),
        ("<*> disk on fire", 1, True, False, True, 127),
        ("<*> pool is empty", 5, False, True, True, 122),
        ("<*> queue <*> took <*> ms", 100, False, False, False, 1),
    ]


def test_template_discovery_flags_anomalies_despite_masking_and_merges_truncated_lines(
    spark,
):
    def make_delete_line(bitstream_id: object) -> str:
        return f"{LOG_PREFIX}Store @ u@x.example:session_id=S:delete_bitstream:bitstream_id={bitstream_id}"

    healthy = f"{LOG_PREFIX}pool size=5 is healthy"
    anomalous = [
        f"{LOG_PREFIX}pool size=0 EXHAUSTED giving up",
        make_delete_line("abc-def"),
    ]
    truncated = [
        healthy[:-3],
        healthy[:-9],
        healthy[26:],
        make_delete_line(7)[:40],
        make_delete_line(7)[46:],
    ]
    lines = [
        *anomalous,
        *[healthy] * 2000,
        *map(make_delete_line, range(20)),
        *truncated,
    ]
    lines_df = make_dataframe(
        spark, "log_line", make_log_rows("site.log.2025-01-05", lines)
    )
    templates_df = discover_templates(
        lines_df, 10, 0.02, new_days=0, names={"application": "site.log"}
    )
    assert collect_sorted_rows(
        templates_df, "line_no", "lines", "cut_lines", "missed_lines", "needs_review"
    ) == [
        (1, 1, 0, 1, True),
        (2, 23, 2, 1, True),
        (3, 2003, 3, 2000, False),
    ]


def test_searches_take_linear_time_on_very_long_lines(spark):
    lines = [
        f"{LOG_PREFIX}SWORDService {'Authenticated user: ' * 50_000}",
        f"{LOG_PREFIX}Authenticated user: :login: {'SWORDService PasswordServlet ' * 30_000}",
        f"{LOG_PREFIX}{':bundle_id=1:set_logo:' * 50_000}bitstream_id=x",
        "startup" * 150_000,
    ]
    lines_df = make_dataframe(spark, "log_line", make_log_rows("app.log", lines))
    start_time = time.monotonic()
    assert collect_sorted_rows(activity_events(lines_df), "line_no", "parsed") == [
        (1, False)
    ]
    assert (
        not lifecycle_events(lines_df).collect()
        + lines_df.where(is_container_startup()).collect()
    )
    assert time.monotonic() - start_time < 60


def test_template_aggregation_parallelism_scales_with_input_size(spark):
    log_rows = make_log_rows("app.log", [f"pool size={n}" for n in range(20_000)])
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": "200k"}
    with settings(spark, small_partition_conf), finished_stages(spark) as stages:
        templates_df = discover_templates(
            make_dataframe(spark, "log_line", log_rows + log_rows[:500]), 10, 0.001, 7
        )
        assert collect_sorted_rows(templates_df, "template", "lines") == [
            ("pool size=<*>", 20_000)
        ]
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 600


def test_template_discovery_splits_highly_compressed_input_across_tasks(
    spark, tmp_path
):
    data_dir = write_repetitive_logs(tmp_path)
    with settings(spark, SMALL_SPLIT_CONF), finished_stages(spark) as stages:
        assert collect_sorted_rows(
            servers.log_template_discovery(spark, data_dir), "lines"
        ) == [(4_000,)]
        assert {
            key: spark.conf.get(key) for key in SMALL_SPLIT_CONF
        } == SMALL_SPLIT_CONF
    assert get_max_task_shuffle_rows(spark, stages) < 1_000
