"""Tests for host check notices, settings and stored histories, using synthetic command output."""

from datetime import datetime, timedelta
from itertools import permutations

import pytest

from stackwarden.hosts.connections import BASELINES
from stackwarden.hosts.disks import Thresholds
from stackwarden.hosts.versions import merge_version_history
from stackwarden.plans import hosts
from stackwarden.sinks.store import Store
from tests.support import (
    make_dataframe,
    collect_sorted_rows,
    read_part_files,
    write_tables,
)

NOON = datetime(2025, 1, 5, 12)


def day(offset):
    return NOON + timedelta(days=offset)


def make_host_check(check_id, tool, stdout_text=None, **overrides):
    defaults = {"check_id": check_id, "run_id": check_id, "host": "web", "ts": NOON}
    return (
        defaults
        | {"tool": tool, "exit_code": 0, "stdout_text": stdout_text}
        | overrides
    )


def listing(**pct_by_mount):
    lines = (f"dev 9G 8G 1G {pct}% /{mount}\n" for mount, pct in pct_by_mount.items())
    return "header\n" + "".join(lines)


def test_threshold_parsing_skips_comments_and_rejects_duplicate_or_invalid_entries():
    assert Thresholds.parse("\n #/a 1\n\t/b\t70 why\n", 80) == Thresholds(
        {"/b": 70}, 80
    )
    with pytest.raises(ValueError, match="more than one threshold"):
        Thresholds.parse("/b 70\n/b 70", 80)
    with pytest.raises(ValueError, match="whole percent"):
        Thresholds.parse("/b high", 80)


def test_disk_notices_preserve_line_order_and_skip_healthy_checks(spark, tmp_path):
    checks = [
        make_host_check(1, "df", listing(z=51, ok=50, a=11)),
        make_host_check(2, "df", listing(z=50, a=10)),
    ]
    data_dir = write_tables(tmp_path, host_check=checks)
    out = str(tmp_path / "out")
    hosts.disk_alerts(
        spark, data_dir, thresholds="/a 10", default_threshold=50, out=out
    )
    assert read_part_files(out).splitlines() == [
        "Subject: WARNING: Disk too full on web at 2025-01-05 12:00:00",
        "  WARNING: /z is 51% full (1G available)",
        "  WARNING: /a is 11% full (1G available)",
    ]


def test_connection_alerts_write_report_for_every_netstat_check(spark, tmp_path):
    sockets = "".join(
        f"tcp 0 0 a 192.0.2.1:5 {state} 1 2 7/app\n" for state in ("UP", "UP", "IDLE")
    )
    checks = [
        make_host_check(1, "netstat", sockets),
        make_host_check(2, "netstat", sockets.replace(".1:", ".10:")),
    ]
    data_dir = write_tables(tmp_path, host_check=checks)
    out = str(tmp_path / "out")
    limits = {"limit": 2, "expected": 1, "other_services": [4]}
    hosts.connection_alerts(
        spark, data_dir, program="app", address="192.0.2.1", **limits, out=out
    )
    assert read_part_files(out).splitlines() == [
        "Subject: WARNING: Database network connections for web",
        "  total at 2025-01-05 12:00:00: 3 (1 expected here, 5 on the server)",
        "  WARNING: more than 2",
        "  state IDLE: 1",
        "  state UP: 2",
        "  process 7/app: 3",
        "Subject: Database network connections for web",
        "  total at 2025-01-05 12:00:00: 0 (1 expected here, 5 on the server)",
    ]


def test_probe_notices_follow_list_order_and_skip_successful_runs(spark, tmp_path):
    failure_fields = {"run_id": 7, "exit_code": 4, "timeout_s": 20}
    checks = [
        make_host_check(1, "probe", url="http://b.example/", **failure_fields),
        make_host_check(
            2,
            "probe",
            url="http://a.example/",
            list_pos=9,
            description="Home",
            **failure_fields,
        ),
        make_host_check(3, "probe", url="http://a.example/"),
    ]
    hosts.url_failures(
        spark, write_tables(tmp_path, host_check=checks), out=str(tmp_path / "out")
    )
    assert read_part_files(tmp_path / "out").splitlines() == [
        "Subject: URL lookup failure(s) on Sun 2025-01-05 12:00",
        "  [1] Home: http://a.example/ (time limit 20 s)",
        "  [2] ?: http://b.example/ (time limit 20 s)",
    ]


def test_disk_forecast_extrapolates_linear_trend(spark, tmp_path):
    checks = [
        make_host_check(n, "df", listing(up=50 + 2 * n, flat=9), ts=day(n))
        for n in (0, 1, 5)
    ]
    forecast_df = hosts.disk_full_forecast(
        spark, write_tables(tmp_path, host_check=checks)
    )
    flat, rising = collect_sorted_rows(
        forecast_df, "pct_per_day", "fitted_pct", "days_to_full"
    )
    assert flat == (0, 9, None) and rising == pytest.approx((2, 60, 20))


def test_later_readings_are_scored_against_stored_baseline(spark, tmp_path):
    totals_by_day = {-6: 2, -5: 4, -4: 4, -3: 7, -2: 9, -1: 30, 1: 18, 2: 19}
    checks = [
        make_host_check(n, "netstat", "java 10.2.3.4\n" * totals_by_day[n], ts=day(n))
        for n in totals_by_day
    ]
    data_dir = write_tables(tmp_path, host_check=checks)
    out = str(tmp_path / "out")
    anomalies_df = hosts.connection_baseline_anomalies(spark, data_dir, out=out)
    assert collect_sorted_rows(
        Store(spark, out, [BASELINES]).current().read(BASELINES)
    ) == [("web", 5.5, 2.5)]
    assert collect_sorted_rows(anomalies_df, "total", "score") == [(19, 5.4)]


@pytest.mark.parametrize("batches", list(permutations([(0, 1, 3), (1, 2)])))
def test_late_arriving_observation_splits_stored_version_period(
    spark, tmp_path, batches
):
    page_checks = [
        make_host_check(
            n,
            "page",
            f'<meta name="Generator" content="{version}">',
            url="u",
            ts=day(n),
        )
        for n, version in enumerate(["v1", "v1", "v2", "v1"])
    ]
    other_site_check = page_checks[0] | {"check_id": 9, "url": "w"}
    for batch, extra_checks in zip(batches, ([other_site_check], [])):
        checks_df = make_dataframe(
            spark, "host_check", [*(page_checks[n] for n in batch), *extra_checks]
        )
        history_df = merge_version_history(checks_df, str(tmp_path))
    assert collect_sorted_rows(history_df) == [
        ("u", 1, "v1", day(0), day(2), 2),
        ("u", 2, "v2", day(2), day(3), 1),
        ("u", 3, "v1", day(3), None, 1),
        ("w", 1, "v1", day(0), None, 1),
    ]
