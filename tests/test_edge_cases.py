"""Edge-case tests for the jobs, using synthetic input rows and hand-written expected results."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from stackwarden.catalog.layout import Layout
from stackwarden.catalog.merging import MERGED_TABLES, merge_accounts
from stackwarden.hosts.outbox import BODIES, NOTICES
from stackwarden.plans import (
    accounts,
    activity,
    curation,
    files,
    holdings,
    hosts,
    servers,
)
from stackwarden.plans.common import open_catalog
from stackwarden.sinks.store import Store
from tests.support import (
    links,
    make_registry_rows,
    collect_sorted_rows,
    read_part_files,
    values,
    write_tables,
)
from tests.test_hosts import NOON, make_host_check, listing
from tests.test_logs import LOG_PREFIX, make_log_rows

APP_LOG = "app.log.2025-01-05"
TODAY = date(2025, 1, 20)
TOMORROW = date(2025, 1, 21)
LATER = date(2026, 1, 1)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def sockets(count: int) -> str:
    return "tcp 0 0 a 10.2.3.4:5 UP 1 2 7/java\n" * count


def make_request_log_line(
    timestamp: str, user: str, session_id: str, action: str
) -> str:
    return f"{timestamp},000 INFO  View @ {user}:session_id={session_id}:{action}"


@pytest.fixture(scope="module")
def library(tmp_path_factory) -> str:
    """Items 1 and 2 are published, 3 is withdrawn, 4 has no handle, and 9 does not exist."""
    download = "view_bitstream:bitstream_id="
    request_lines = [
        make_request_log_line(
            "2025-01-20 23:59:59", "Anonymous", "s1", f"{download}100"
        ),
        make_request_log_line(
            "2025-01-21 00:00:00", "anonymous", "s1", f"{download}0100"
        ),
        make_request_log_line("2025-01-05 10:00:00", "ann", "s2", f"{download}101"),
        make_request_log_line(
            "2025-01-05 10:00:00", "ann", "s2", "view_item:handle=h/1"
        ),
        make_request_log_line("2024-12-31 10:00:00", "ann", "", "view_item:handle=h/2"),
        make_request_log_line(
            "2024-12-31 10:00:00", "ann", "s3", "view_item:handle=h/9"
        ),
        make_request_log_line(
            "2024-12-31 10:00:00", "ann", "s3", f"{download}{'9' * 20}"
        ),
        make_request_log_line(
            "2025-02-30 10:00:00", "anonymous", "s4", f"{download}100"
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("library"),
        item=[
            (1, 7, True, False, 2),
            (2, 7, True, False, 2),
            (3, 7, True, True, 5),
            (4, 7, True),
        ],
        handle=[("990001/2", 3, 2), *((f"h/{n}", 2, n) for n in (1, 2, 3, 9))],
        named_resource=[
            (2, 3),
            (1, 6),
            (10, 1, "ORIGINAL"),
            (11, 1),
            (12, 1, "ORIGINAL"),
        ],
        registry_entry=[
            *make_registry_rows(),
            (1, "format", None, None, None, "PDF", None, 2),
        ],
        metadatavalue=values(
            *[(1, 10, "dc.title", "ORIGINAL")] * 2,
            (1, 11, "dc.title", "ORIGINAL"),
            (1, 12, "dc.title", "ORIGINAL "),
            (2, 12, "dc.title", "ORIGINAL"),
            (6, 1, "dc.title", "Anonymous"),
            (2, 2, "dc.date.accessioned", "2024-01-01"),
            (2, 2, "dc.date.accessioned", "2023-05-01"),
        ),
        catalog_link=links(
            item2bundle=[
                (1, 10),
                (1, 10),
                (1, 11),
                (2, 12),
                (3, 10),
                (4, 10),
                (9, 11),
                (None, 10),
            ],
            bundle2bitstream=[
                (10, 100),
                *((11, n) for n in (100, 101, 102, 103, 105)),
                (12, 104),
            ],
        ),
        bitstream=[
            (100, False, 1, 10, md5(b"paper").upper(), "altered"),
            (101, False, None, None, md5(b"lost"), None),
            (102, None, 1, 1, f"{md5(b'')} ", "empty-1"),
            (103, True, 1, 1, md5(b"paper"), "deleted"),
            (104, False, 8, 5, md5(b""), "empty-2"),
            (105, False, 1, 7, md5(b"other"), "twin"),
        ],
        asset_file=[
            *((path, b"other") for path in ("altered", "deleted", "twin")),
            *((path, b"") for path in ("empty-1", "empty-2")),
            *((path, b"paper") for path in ("stray-b", "stray-a")),
        ],
        resourcepolicy=[
            (1, 0, 100, 11, 99, TOMORROW),
            (2, 0, 100, 0, 1, TODAY),
            (3, 0, 100, 0, 1, None),
            (4, 0, 101, 0, 1, LATER),
            (5, 2, 105, 0, 1, LATER),
        ],
        log_line=make_log_rows(APP_LOG, request_lines) * 2,
    )


def test_content_counts_are_deduplicated_and_require_exact_bundle_name(spark, library):
    assert collect_sorted_rows(holdings.items_with_content(spark, library)) == [
        (1, 3),
        (3, 1),
        (4, 1),
        (9, 3),
    ]
    legacy_df = holdings.items_with_content(spark, library, layout=Layout.LEGACY)
    assert collect_sorted_rows(legacy_df) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_any_future_dated_file_policy_counts_as_embargo(spark, library):
    assert collect_sorted_rows(holdings.embargoed_items(spark, library)) == [
        (1, 2, LATER),
        (3, 1, TOMORROW),
        (4, 1, TOMORROW),
        (9, 2, LATER),
    ]


def test_legacy_stats_use_name_columns_and_first_accession_date(spark, library):
    [stats] = collect_sorted_rows(
        holdings.repository_stats_legacy_layout(spark, library)
    )
    assert stats[:8] == (1, 1, 2, 0, 2, "2023", 0, 1)


def test_layout_reconciliation_requires_exact_match(spark, library):
    assert collect_sorted_rows(curation.layout_reconciliation(spark, library)) == [
        (1, 11, "title", None, "ORIGINAL"),
        (1, 12, "title", "ORIGINAL", "ORIGINAL "),
        (2, 2, "content", "open", "metadata_only"),
        (6, 1, "title", None, "Anonymous"),
    ]


def test_public_access_audit_reports_first_matching_finding_per_file(spark, library):
    assert collect_sorted_rows(accounts.public_access_audit(spark, library)) == [
        (1, 100, 2, "embargo_bypassed", 2),
        (1, 105, 2, "closed", None),
        (3, 100, 5, "withdrawn_public", 2),
        (4, 100, None, "unpublished_public", 2),
    ]


def test_storage_counts_each_file_once_per_owning_collection(spark, library):
    assert collect_sorted_rows(files.storage_by_collection_format(spark, library)) == [
        ("collection", 2, None, 4, 22, 2),
        ("collection", 5, None, 1, 10, 0),
        ("detail", 2, None, 1, 0, 1),
        ("detail", 2, 1, 2, 17, 0),
        ("detail", 2, 8, 1, 5, 1),
        ("detail", 5, 1, 1, 10, 0),
        ("format", None, None, 1, 0, 1),
        ("format", None, 1, 3, 27, 0),
        ("format", None, 8, 1, 5, 1),
        ("total", None, None, 5, 32, 2),
    ]


def test_cleanup_flags_only_live_non_empty_files_as_duplicates(spark, library):
    assert collect_sorted_rows(files.asset_store_cleanup(spark, library)) == [
        ("deleted", "deleted", 5, None),
        ("stray-a", "orphan", 5, None),
        ("stray-b", "orphan", 5, None),
        ("twin", "copy", 5, "altered"),
    ]


def test_repair_plan_uses_any_intact_copy_and_writes_copy_and_backup_lists(
    spark, library, tmp_path
):
    assert collect_sorted_rows(
        files.fixity_repair_plan(spark, library, out=str(tmp_path))
    ) == [
        (100, "altered", "changed", 2, "stray-a", "copy"),
        (101, None, "missing", 0, None, "backup"),
        (102, "empty-1", "changed", 0, None, "no_checksum"),
    ]
    copy_csv = read_part_files(tmp_path / "copy")
    assert copy_csv == "bitstream_id,source_path,store_path\n100,stray-a,altered\n"
    assert read_part_files(tmp_path / "backup") == "bitstream_id,store_path\n101,\n"


def test_embargo_breaches_count_anonymous_downloads_before_lift_date(spark, library):
    last_embargoed_ts = datetime(2025, 1, 20, 23, 59, 59)
    breaches_df = files.embargo_breaches(spark, library)
    assert collect_sorted_rows(breaches_df) == [
        (100, TOMORROW, 1, last_embargoed_ts, last_embargoed_ts)
    ]


def test_damaged_file_demand_deduplicates_requests_and_skips_invalid_timestamps(
    spark, library
):
    demand_df = files.damaged_file_demand(spark, library)
    assert collect_sorted_rows(demand_df, "bitstream_id", "requests") == [
        (100, 2),
        (101, 1),
        (102, 0),
        (103, 0),
    ]


def test_usage_counts_requests_once_per_item_and_keeps_unmatched_requests(
    spark, library
):
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    assert collect_sorted_rows(files.item_usage_report(spark, library)) == [
        (None, december, None, 1, 1, 1),
        (1, january, 2, 1, 3, 2),
        (2, december, 2, 1, 0, 0),
        (3, january, 5, 0, 2, 1),
        (4, january, None, 0, 2, 1),
    ]


@pytest.mark.parametrize(
    "job, users",
    [
        (
            activity.failed_login_events,
            {
                ":failed_login:email=a,:email= B ,c": " B ",
                ":failed_login:email=,": "",
                ":failed_login:Email=a": None,
            },
        ),
        (
            activity.autoregister_events,
            {":autoregister:netid=a:netid=b ": "b ", ":autoregister:": None},
        ),
        (
            activity.sword_login_events,
            {
                "SWORDService Authenticated user: a; b;  ": "a; b",
                "SWORDService Authenticated user: a; b": None,
                "SWORDService Authenticated user:a;": None,
            },
        ),
    ],
)
def test_events_use_last_username_match_and_keep_unparsed_lines(
    spark, tmp_path, job, users
):
    non_matching = [":FAILED_LOGIN:email=a", "Authenticated user: a; SWORDService;"]
    log_rows = make_log_rows(
        APP_LOG, [LOG_PREFIX + message for message in [*users, *non_matching]]
    )
    events_df = job(spark, write_tables(tmp_path, log_line=log_rows * 2))
    expected = [
        (n, user, user is not None) for n, user in enumerate(users.values(), start=1)
    ]
    assert collect_sorted_rows(events_df, "line_no", "username", "parsed") == sorted(
        expected * 2
    )


def test_permission_errors_ignore_ascii_case_in_catalina_and_cocoon_logs(
    spark, tmp_path
):
    lines = ["\tat FilePERMISSIONs", "permiſſion"]
    file_names = ["catalina.out-1.gz", "cocoon.log", "app.log", "Catalina.out"]
    data_dir = write_tables(
        tmp_path,
        log_line=[row for name in file_names for row in make_log_rows(name, lines)],
    )
    errors_df = servers.permission_errors(spark, data_dir)
    assert collect_sorted_rows(errors_df, "file_name", "line_no") == [
        (file_names[0], 1),
        (file_names[1], 1),
    ]


def test_version_is_first_quoted_value_in_complete_generator_tag(spark, tmp_path):
    page = """<a href="x"><meta name="Generator"\ncontent="v 1"><metaname="Generator" content="">
        <meta id="a" name="Generator" content="late"><meta name="generator" content="lower">
        <meta name="Generator" content="open><meta name="Generator" content="cut" """
    data_dir = write_tables(tmp_path, host_check=[make_host_check(1, "page", page)])
    versions_df = hosts.generator_versions(spark, data_dir)
    assert collect_sorted_rows(versions_df, "tag_no", "version") == [
        (1, "v 1"),
        (2, ""),
        (3, None),
    ]


def test_wrapped_disk_line_uses_device_from_preceding_single_field_line(
    spark, tmp_path
):
    lines = [
        "/dev/header-like",
        " 9G 8G 1G 81% /a",
        " 9G 8G 1G 82% /orphan",
        "/dev/long",
        "\t9G 8G 2G - /b",
        "two words",
        " 9G 8G 1G 83% /c",
        "/dev/d 9G 8G 1G 84% /old disk",
    ]
    data_dir = write_tables(
        tmp_path, host_check=[make_host_check(1, "df", "\n".join(lines))] * 2
    )
    assert collect_sorted_rows(
        hosts.disk_usage(spark, data_dir), "line_no", "device", "pct", "mount"
    ) == [
        (2, "/dev/header-like", 81, "/a"),
        (5, "/dev/long", None, "/b"),
    ]


def test_missed_checks_reports_only_gaps_longer_than_one_day(spark, tmp_path):
    timestamps = [NOON, NOON + DAY, NOON + 2 * DAY + SECOND / 2]
    checks = [
        *(make_host_check(n, "df", ts=ts) for n, ts in enumerate(timestamps)),
        make_host_check(9, "probe"),
    ]
    assert collect_sorted_rows(
        hosts.missed_checks(spark, write_tables(tmp_path, host_check=checks))
    ) == [
        ("web", "df", timestamps[1], timestamps[2], 86_400),
        ("web", "probe", NOON, None, 172_800),
    ]


def test_headroom_forward_fills_latest_host_total_for_exactly_one_day(spark, tmp_path):
    checks = [
        make_host_check(1, "netstat", sockets(86), host="a"),
        make_host_check(2, "netstat", sockets(79), host="a"),
        make_host_check(3, "netstat", sockets(6), host="b", ts=NOON + DAY),
        make_host_check(4, "netstat", sockets(80), host="c", ts=NOON + DAY + SECOND),
        make_host_check(5, "netstat", sockets(50), host="c", exit_code=1),
    ]
    headroom_df = hosts.connection_headroom(
        spark, write_tables(tmp_path, host_check=checks * 2)
    )
    assert collect_sorted_rows(
        headroom_df, "check_id", "headroom", "server_level", "host_level"
    ) == [
        (1, 6, "ok", "over"),
        (2, 6, "ok", "ok"),
        (3, 0, "at_risk", "ok"),
        (4, -1, "over", "at_risk"),
    ]


def test_outage_triage_counts_events_from_last_success_to_recovery(spark, tmp_path):
    exit_codes = enumerate([0, 0, 4, 4, 0, 4])
    checks = [
        make_host_check(n, "probe", url="u", exit_code=code, ts=NOON + n * SECOND)
        for n, code in exit_codes
    ]
    checks.append(make_host_check(10, "df", listing(a=81, b=82), ts=NOON + 4 * SECOND))
    checks.append(
        make_host_check(11, "netstat", sockets(66), ts=NOON + 5 * SECOND, exit_code=1)
    )
    error_lines = [f"{NOON + n * SECOND},000 ERROR x" for n in (0, 1, 1, 6)]
    restart_rows = make_log_rows(
        "catalina.out", ["Jan 05, 2025 12:00:02 PM startup load"]
    )
    log_rows = [
        *make_log_rows(APP_LOG, error_lines),
        *make_log_rows(APP_LOG, error_lines, host="other"),
        *restart_rows,
    ]
    data_dir = write_tables(tmp_path, host_check=checks * 2, log_line=log_rows * 2)
    assert collect_sorted_rows(hosts.outage_triage(spark, data_dir)) == [
        (2, "web", "u", NOON + SECOND, NOON + 4 * SECOND, 1, 2, 2, 0),
        (5, "web", "u", NOON + 4 * SECOND, NOON + 5 * SECOND, 0, 0, 2, 1),
    ]


def test_outbox_stores_recipients_subjects_and_bodies(spark, tmp_path):
    checks = [
        make_host_check(1, "df", listing(z=81, a=82), ts=NOON + 0.9 * SECOND),
        make_host_check(2, "df", listing(z=80)),
        make_host_check(3, "netstat", sockets(66)),
        make_host_check(4, "probe", run_id=7, host="first", ts=NOON - SECOND),
        make_host_check(
            5, "probe", run_id=7, exit_code=4, description="Home", url="u", timeout_s=2
        ),
    ]
    data_dir = write_tables(tmp_path, host_check=checks * 2)
    out = str(tmp_path / "out")
    recipients = {
        "disk": "d@x.example",
        "connections": "c@x.example",
        "url": "u@x.example",
    }
    hosts.notice_outbox(spark, data_dir, recipients=recipients, out=out)
    outbox = Store(spark, out, [NOTICES, BODIES]).current()
    notices_df = outbox.read(NOTICES)
    assert collect_sorted_rows(
        notices_df, "source_id", "host", "subject", "findings", "recipients"
    ) == [
        (
            1,
            "web",
            "WARNING: Disk too full on web at 2025-01-05 12:00:00",
            2,
            "d@x.example",
        ),
        (3, "web", "WARNING: Database network connections for web", 1, "c@x.example"),
        (7, "first", "URL lookup failure(s) on Sun 2025-01-05 11:59", 1, "u@x.example"),
    ]
    body_lines = [
        row[-1]
        for row in collect_sorted_rows(
            outbox.read(BODIES), "source_id", "position", "text"
        )
    ]
    assert [line[:11] for line in body_lines[:2]] == ["WARNING: /z", "WARNING: /a"]
    assert body_lines[3:] == [
        "WARNING: more than 65",
        "state UP: 66",
        "process 7/java: 66",
        "[1] Home: u (time limit 2 s)",
    ]


def test_account_is_dormant_only_without_login_since_cutoff(spark, tmp_path):
    login_lines = [
        "2024-12-21 00:00:00,0 PasswordServlet @  A@X :session_id=s:login:",
        "2024-12-20 23:59:59,0 SWORDService Authenticated user: b@x;",
        "2025-01-05 00:00:00,0 PasswordServlet @  :session_id=s:login:",
    ]
    data_dir = write_tables(
        tmp_path,
        eperson=[(1, "a@x", True), (2, "B@x", None), (3, " ", True), (4, "d@x", False)],
        item=[(1, 2, False, True)],
        catalog_link=links(subscription=[(99, 3)]),
        log_line=make_log_rows(APP_LOG, login_lines),
    )
    assert collect_sorted_rows(accounts.dormant_accounts(spark, data_dir)) == [
        (2, "B@x", datetime(2024, 12, 20, 23, 59, 59), 1, 0, 0, False),
        (3, " ", None, 0, 0, 0, True),
    ]


def test_account_merge_reassigns_non_duplicate_rows_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        eperson=[
            (1, "a@x", False),
            (2, "A@x", None, "n"),
            (3, "c@x", True, "N"),
            (4, "d@x"),
        ],
        item=[(1, 3), (2, 4)],
        metadatavalue=[(1, 7, 1), (2, 2, 1)],
        catalog_link=links(
            subscription=[(8, 1), (8, 2), (9, 3), (9, 1), (None, 1), (None, 1)]
        ),
    )
    merge_log_df = accounts.account_merge(spark, data_dir, out=str(tmp_path / "out"))
    assert collect_sorted_rows(
        merge_log_df.where("outcome = 'dropped'"), "source_table", "row_id"
    ) == [
        ("eperson", 1),
        ("eperson", 3),
        ("metadatavalue", 1),
        ("subscription", 1),
        ("subscription", 4),
    ]
    snapshot = Store(spark, str(tmp_path / "out"), []).current()
    merged = {name: snapshot.read(table) for name, table in MERGED_TABLES.items()}
    assert collect_sorted_rows(merged["eperson"], "eperson_id") == [(2,), (4,)]
    assert collect_sorted_rows(merged["item"], "item_id", "submitter_id") == [
        (1, 2),
        (2, 4),
    ]
    assert collect_sorted_rows(merged["subscription"]) == [
        (2, 8, 2),
        (3, 9, 2),
        (5, None, 2),
        (6, None, 2),
    ]
    merged_catalog = open_catalog(spark, data_dir).replacing(**merged)
    assert merge_accounts(merged_catalog, str(tmp_path / "again")).isEmpty()
