"""Streams end at the batch result, whatever the order of arrival and however they are stopped."""

import gzip
import random
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stackwarden.plans import sql, streams
from stackwarden.schemas import SCHEMAS
from stackwarden.sinks.store import Store, Update
from stackwarden.streaming import ingest
from tests.messy_tables import MessyDataGenerator
from tests.support import make_arrow_table, assert_matches_sql, collect_sorted_rows

STREAMS = [
    streams.user_activity_stream,
    streams.failed_login_alert_stream,
    streams.last_login_upsert_stream,
    streams.user_session_stream,
    streams.removal_deletion_stream,
    streams.trace_refresh_stream,
    streams.disk_alert_change_stream,
    streams.database_load_stream,
]
STREAMED_TABLES = ("log_line", "host_check")


class FileStreamSource:
    """A data folder whose logs and checks arrive file by file."""

    def __init__(self, folder: Path, **tables: list) -> None:
        self.folder = folder
        self.path = str(folder)
        self.out = str(folder / "out")
        self.deliveries = 0
        for name, schema in SCHEMAS.items():
            path = folder / f"{name}.parquet"
            if name in STREAMED_TABLES:
                path.mkdir()
            else:
                pq.write_table(make_arrow_table(schema, tables.get(name, ())), path)

    def deliver(self, **tables: list) -> None:
        """Add one file to each of the given tables."""
        self.deliveries += 1
        for name, rows in tables.items():
            path = self.folder / f"{name}.parquet" / f"{self.deliveries}.parquet"
            pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)


def login(line_no: int, time: str) -> tuple:
    """A made-up login, and failed login, of one user in one session."""
    line = f"2025-01-05 {time},0 PasswordServlet @ u:session_id=S:login:failed_login:email=u"
    return ("web", "app.log.2025-01-05", line_no, line)


@pytest.fixture(scope="module")
def replays(spark, tmp_path_factory) -> dict[object, Future]:
    """Each stream fed three runs of rows in order of time, then one of late and repeated rows."""

    def replay(stream) -> None:
        tables = MessyDataGenerator(3).tables()
        rng = random.Random(4)
        inbox = FileStreamSource(folders[stream], **tables)
        arrivals = [{name: [] for name in STREAMED_TABLES} for _ in range(4)]
        for name in STREAMED_TABLES:
            # The fourth column is a check's time, or a line that opens with its time.
            rows = sorted(tables[name], key=lambda row: row[3])
            for place, row in enumerate(rows):
                due = 3 * place // len(rows)
                arrivals[rng.choice([due, due, 3])][name].append(row)
        for arrival in arrivals:
            inbox.deliver(**arrival)
            result = stream(spark, inbox.path, out=inbox.out)
            assert_matches_sql(result, sql.build_sql(stream.__name__), inbox.path)

    folders = {stream: tmp_path_factory.mktemp(stream.__name__) for stream in STREAMS}
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        futures = {stream: pool.submit(replay, stream) for stream in STREAMS}
    return futures


@pytest.mark.parametrize("stream", STREAMS)
def test_every_run_ends_at_the_result_for_all_rows_so_far(replays, stream):
    replays[stream].result()


@pytest.mark.parametrize(
    "stream", [streams.last_login_upsert_stream, streams.failed_login_alert_stream]
)
@pytest.mark.parametrize("owner, step", [(Update, "write"), (Store, "_compact")])
def test_a_batch_that_fails_before_or_after_publishing_counts_once(
    spark, tmp_path, monkeypatch, stream, owner, step
):
    def then_stop(*arguments):
        original(*arguments)
        raise InterruptedError("stopped by the test")

    inbox = FileStreamSource(tmp_path)
    original = getattr(owner, step)
    inbox.deliver(log_line=[login(n, "10:00:00") for n in range(4)], host_check=[])
    stream(spark, inbox.path, out=inbox.out)
    inbox.deliver(log_line=[login(n, "10:00:00") for n in range(2, 7)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(owner, step, then_stop)
        stream(spark, inbox.path, out=inbox.out)
    resumed = stream(spark, inbox.path, out=inbox.out)
    assert_matches_sql(resumed, sql.build_sql(stream.__name__), inbox.path)


def test_a_late_line_unites_two_visits_without_rereading_their_file(spark, tmp_path):
    inbox = FileStreamSource(tmp_path)
    inbox.deliver(log_line=[login(1, "10:00:00"), login(3, "11:00:00")])
    assert streams.user_session_stream(spark, inbox.path, out=inbox.out).count() == 2
    (tmp_path / "log_line.parquet" / "1.parquet").write_bytes(
        b"made unreadable by the test"
    )
    inbox.deliver(log_line=[login(2, "10:30:00")])
    visits = streams.user_session_stream(spark, inbox.path, out=inbox.out)
    assert collect_sorted_rows(visits, "session_id", "line_count") == [("S", 3)]


def test_raw_logs_flow_through_the_table_into_a_stream(spark, tmp_path):
    logs = tmp_path / "logs"
    data_dir = str(tmp_path / "data")
    out = str(tmp_path / "out")
    host = logs / "web [1] %41"
    host.mkdir(parents=True)
    assert streams.log_ingest_stream(spark, str(logs), out=data_dir).isEmpty()
    text = f"other\n{login(2, '10:00:00')[-1]}\n".encode()
    for name, content in (("app.log.1", text), ("app.log.2.gz", gzip.compress(text))):
        (host / name).write_bytes(content)
        streams.log_ingest_stream(spark, str(logs), out=data_dir)
        events = streams.user_activity_stream(spark, data_dir, kinds=["login"], out=out)
    assert collect_sorted_rows(events, "host", "file_name", "line_no") == [
        (host.name, "app.log.1", 2),
        (host.name, "app.log.2.gz", 2),
    ]


@pytest.mark.parametrize(
    "owner, step", [(Update, "write"), (Store, "_compact"), (ingest, "move_file")]
)
def test_an_ingestion_that_is_stopped_at_any_step_doubles_no_login(
    spark, tmp_path, monkeypatch, owner, step
):
    def then_stop(*arguments):
        original(*arguments)
        raise InterruptedError("stopped by the test")

    def follow():
        return streams.user_activity_stream(
            spark, data_dir, kinds=["login"], **names, out=out
        )

    logs = tmp_path / "logs"
    data_dir = str(tmp_path / "data")
    out = str(tmp_path / "out")
    names = {"log_names": {"application": "_site.log"}}
    original = getattr(owner, step)
    hosts = [f".web{n}" for n in range(6)]
    for host in hosts:
        (logs / host).mkdir(parents=True)
        (logs / host / "_site.log").write_text(f"{login(1, '10:00:00')[-1]}\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(owner, step, then_stop)
        streams.log_ingest_stream(spark, str(logs), **names, out=data_dir)
    follow()
    lines = streams.log_ingest_stream(spark, str(logs), **names, out=data_dir)
    assert collect_sorted_rows(lines, "host", "seq", "log_kind") == [
        (host, 1, "application") for host in hosts
    ]
    assert collect_sorted_rows(follow(), "host") == [(host,) for host in hosts]


def day_of_traffic(host: int) -> dict[str, list]:
    """Made-up lines and checks of one host, about accounts, sessions and files of its own."""
    start = f"2025-01-05 10:00:00,0 PasswordServlet @ u{host}:session_id=S{host}"
    messages = [
        f":login:failed_login:email=u{host}",
        f":remove_bitstream:bundle_id={host},bitstream_id={host}",
        f":add_bundle:item_id={host},bundle_id={host}",
    ]
    outputs = {"df": "header\ndev 9G 8G 1G 99% /\n", "netstat": "10.2.3.4 java\n"}
    check = {
        "run_id": 0,
        "host": f"h{host}",
        "exit_code": 0,
        "ts": datetime(2025 + host, 1, 5),
    }
    return {
        "log_line": [
            (f"h{host}", "app.log.1", n, start + end) for n, end in enumerate(messages)
        ],
        "host_check": [
            check | {"check_id": 2 * host + n, "tool": tool, "stdout_text": output}
            for n, (tool, output) in enumerate(outputs.items())
        ],
    }


def get_shuffle_rows_by_stage(spark) -> dict[int, int]:
    """The rows that each of the application's recent stages has written to a shuffle."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    newest = (
        context.statusStore()
        .stageList(None, False, False, no_quantiles, None)
        .take(300)
    )
    stages = map(newest.apply, range(newest.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


@pytest.mark.parametrize("stream", STREAMS[1:])
def test_a_small_late_batch_does_not_shuffle_the_history(scattered, tmp_path, stream):
    def deliver(hosts: range) -> int:
        days = list(map(day_of_traffic, hosts))
        inbox.deliver(
            **{
                name: [row for day in days for row in day[name]]
                for name in STREAMED_TABLES
            }
        )
        before = max(get_shuffle_rows_by_stage(scattered), default=-1)
        stream(scattered, inbox.path, out=inbox.out)
        return sum(
            rows
            for stage, rows in get_shuffle_rows_by_stage(scattered).items()
            if stage > before
        )

    everyone = range(3000)
    inbox = FileStreamSource(
        tmp_path,
        handle=[(f"1/{n}", 2, n) for n in everyone],
        catalog_link=[(n, "item2bundle", n, n) for n in everyone],
    )
    assert deliver(everyone[::2]) > 1000 and deliver(everyone[1::2]) > 1000
    assert deliver(everyone[:1]) < 100


@pytest.mark.parametrize(
    "stream", [streams.user_activity_stream, streams.database_load_stream]
)
def test_a_stream_without_files_gives_no_rows(spark, tmp_path, stream):
    assert stream(spark, FileStreamSource(tmp_path).path).isEmpty()


def test_an_unknown_kind_is_refused_before_the_stream_starts(spark, tmp_path):
    inbox = FileStreamSource(tmp_path)
    with pytest.raises(ValueError, match="logout"):
        streams.user_activity_stream(spark, inbox.path, kinds=["logout"], out=inbox.out)
    assert not Path(inbox.out).exists()
