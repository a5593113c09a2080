"""Streaming outputs match Python reference implementations despite out-of-order data and restarts."""

import random
import threading
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from forgelens.ingest.quarantine import Quarantine
from forgelens.schema import FETCHED_EVENT, STORED_EVENT
from forgelens.scratch import Scratch
from forgelens.sources.archive import stream_lines
from forgelens.sources.tables import stream_parquet
from forgelens.streaming import bursts, commits, feeds, first_hour, members, sessions
from forgelens.warehouse.journal import Journal
from forgelens.warehouse.table import Table
from tests.support import (
    generate_edge_case_events,
    to_multiset,
    list_data_files,
    event,
    killed_at,
    to_nested_event,
    simulate_restart,
    settings,
    unreadable,
    write_hourly_archive,
    write_parquet,
)


class LandingZone:
    """A streaming source directory that receives events as flat rows, nested rows or archive lines."""

    def __init__(self, spark, folder, form="flat"):
        self.spark = spark
        self.folder = folder
        self.form = form
        self.files = 0

    def land(self, events):
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        if self.form == "lines":
            write_hourly_archive(self.folder, f"2024-03-20-{self.files}", *events)
        elif self.form == "nested":
            rows = [
                {**to_nested_event(event), "archive_date": event.load_date}
                for event in events
            ]
            write_parquet(path, rows, FETCHED_EVENT)
        else:
            write_parquet(path, events)
        return self.stream()

    def stream(self):
        if self.form == "lines":
            return stream_lines(self.spark, self.folder, files_per_batch=1)
        schema = FETCHED_EVENT if self.form == "nested" else STORED_EVENT
        return stream_parquet(self.spark, self.folder, schema, files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def group_events(events, key):
    groups = defaultdict(list)
    for row in events:
        groups[key(row)].append(row)
    return groups.items()


def filter_push_events(events):
    return [row for row in events if row.type == "PushEvent"]


def sum_commits(events):
    return sum(row.commit_amount for row in events)


def actor_day(row):
    return row.created_at.date(), row.actor_id


def zero_commit_devs(events):
    devs_per_day = Counter(
        day
        for (day, _), rows in group_events(events, actor_day)
        if not sum_commits(rows)
    )
    return [(count, day) for day, count in devs_per_day.items()]


def daily_commits(events):
    totals = [
        (*key, sum_commits(rows))
        for key, rows in group_events(filter_push_events(events), actor_day)
    ]
    return [row for row in totals if row[-1] > 1]


def large_repos(events):
    for repo_id, rows in group_events(
        filter_push_events(events), lambda row: row.repo_id
    ):
        by_actor = group_events(rows, lambda row: row.actor_id)
        first_push_times = sorted(
            min(row.created_at for row in pushes) for _, pushes in by_actor
        )
        if len(first_push_times) > 10:
            yield repo_id, len(first_push_times), first_push_times[10]


def actor_sessions(events):
    for actor_id, rows in group_events(events, lambda row: row.actor_id):
        session_groups = []
        for row in sorted(rows, key=lambda row: row.created_at):
            if not session_groups or row.created_at - session_groups[-1][
                -1
            ].created_at > timedelta(seconds=1_800):
                session_groups.append([])
            session_groups[-1].append(row)
        for session in session_groups if actor_id else []:
            yield actor_id, session[0].created_at, session[-1].created_at, len(
                session
            ), sum_commits(session)


def push_bursts(events):
    windows = defaultdict(list)
    for row in filter_push_events(events):
        start = row.created_at.replace(minute=row.created_at.minute // 5 * 5, second=0)
        for minutes in (0, 5):
            windows[row.actor_id, start - timedelta(minutes=minutes)].append(row)
    return [
        (*key, len(rows), sum_commits(rows))
        for key, rows in windows.items()
        if len(rows) > 9
    ]


def first_hour_pushes(events):
    for creation in events:
        if (creation.type, creation.ref_type) == (
            "CreateEvent",
            "repository",
        ) and creation.repo_id:
            for push in filter_push_events(events):
                delay_seconds = int(
                    (push.created_at - creation.created_at).total_seconds()
                )
                if push.repo_id == creation.repo_id and 0 <= delay_seconds <= 3_600:
                    actor_ids = creation.actor_id, push.actor_id
                    yield creation.repo_id, creation.id, push.id, *actor_ids, delay_seconds, push.commit_amount


def distinct_events(events):
    return {row[:-1] for row in events}


def hourly_activity(events):
    groups = group_events(
        events, lambda row: (row.created_at.replace(minute=0, second=0), row.type)
    )
    for key, rows in groups:
        yield *key, len(rows), sum_commits(rows), len({row.actor_id for row in rows})


@pytest.mark.parametrize(
    ("job", "form", "by_hand"),
    [
        (commits.track_zero_commit_devs, "flat", zero_commit_devs),
        (commits.track_daily_commits, "nested", daily_commits),
        (members.track_repo_members, "flat", large_repos),
        (sessions.track_actor_sessions, "flat", actor_sessions),
        (bursts.track_push_bursts, "flat", push_bursts),
        (first_hour.track_first_hour_pushes, "flat", first_hour_pushes),
        (feeds.track_distinct_events, "lines", distinct_events),
        (feeds.track_hourly_activity, "lines", hourly_activity),
    ],
)
def test_shuffled_batches_with_replay_and_restart(
    spark, warehouse, archive, job, form, by_hand
):
    burst = [
        event(datetime(2024, 3, 10, 2, 26) + timedelta(seconds=29 * n))
        for n in range(30)
    ]
    events = generate_edge_case_events(seed=3, count=900) + burst
    random.Random(3).shuffle(events)
    source = LandingZone(spark, archive, form)

    job(warehouse, source.land(events[:300]))
    source.land(events[300:600])
    with killed_at(Scratch, "__exit__"):
        job(warehouse, source.stream())
    source.land([])
    result_df = job(simulate_restart(warehouse), source.land(events[600:]))
    assert to_multiset(result_df) == to_multiset(by_hand(events)) != to_multiset([])


def test_late_commit_removes_day_from_zero_commit_counts(spark, warehouse, archive):
    source = LandingZone(spark, archive)
    job = commits.track_zero_commit_devs
    assert to_multiset(job(warehouse, source.land([event()]))) == to_multiset(
        [(1, date(2024, 1, 31))]
    )
    assert to_multiset(job(warehouse, source.land([event(commits=1)]))) == to_multiset(
        []
    )


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse, archive):
    source = LandingZone(spark, archive)
    job = sessions.track_actor_sessions
    before_midnight = event("2024-01-31 23:30")
    after_midnight = event("2024-02-01 00:30")
    after_timeout = event("2024-02-01 01:00:01")
    assert (
        job(
            warehouse, source.land([before_midnight, after_midnight, after_timeout])
        ).count()
        == 3
    )
    assert to_multiset(
        job(warehouse, source.land([event("2024-02-01 00:00", commits=4)]))
    ) == to_multiset(
        [
            (1, before_midnight.created_at, after_midnight.created_at, 3, 4),
            (1, *[after_timeout.created_at] * 2, 1, 0),
        ]
    )


def test_large_repo_notice_is_emitted_once(spark, warehouse, archive):
    source = LandingZone(spark, archive)
    job = members.track_repo_members
    pushes = [event(datetime(2024, 2, day), actor=day) for day in range(1, 12)]
    source.land(pushes[:10])
    with killed_at(Scratch, "__exit__", call=2):
        job(warehouse, source.land(pushes[10:]))
    result_df = job(
        simulate_restart(warehouse), source.land([event("2024-01-05 10:00", actor=99)])
    )
    assert to_multiset(result_df) == to_multiset([(1, 12, datetime(2024, 2, 10))])
    notices_df = Table(simulate_restart(warehouse), members.NOTICES).rows()
    assert to_multiset(notices_df) == to_multiset([(1, 11, datetime(2024, 2, 11))])


def test_quarantines_invalid_records_and_processes_valid_ones(
    spark, warehouse, archive, tmp_path
):
    # The error page and the negative id are synthetic test data.
    lines_df = LandingZone(spark, archive, "lines").land([event(), "502"])
    assert feeds.track_distinct_events(warehouse, lines_df).count() == 1
    quarantined_df = Quarantine(warehouse, feeds.EVENT_FEED).rows()
    assert quarantined_df.first() == ("2024-03-20-1.json.gz", 2, "502", "malformed")

    source = LandingZone(spark, tmp_path / "nested", "nested")
    nested_df = source.land([event(commits=2), event(repo=-1)])
    assert commits.track_daily_commits(warehouse, nested_df).count() == 1
    (rejected,) = spark.read.parquet(
        warehouse.path_of(commits.EVENT_QUARANTINE)
    ).collect()
    assert (rejected.reason, rejected.event.repo.id) == ("out_of_range", -1)


def test_feeds_run_concurrently_on_two_folders_with_identical_file_names(
    spark, warehouse, tmp_path
):
    folders = [tmp_path / "first", tmp_path / "second"]
    for folder in folders:
        folder.mkdir()
        write_hourly_archive(
            folder, "2024-01-31-0", event(), f"a made-up bad line in the {folder.name}"
        )
    lines_df = stream_lines(spark, folders[0]).union(stream_lines(spark, folders[1]))
    warehouse.create_database()
    jobs = [feeds.track_distinct_events, feeds.track_hourly_activity]
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(lambda job: job(warehouse, lines_df).count(), jobs)) == [
            1,
            1,
        ]
    for target in (feeds.EVENT_FEED, feeds.HOURLY_ACTIVITY):
        assert to_multiset(Quarantine(warehouse, target).rows().select("line_no")) == {
            (2,): 2
        }


@pytest.mark.parametrize(
    ("job", "state", "by_hand"),
    [
        (
            members.track_repo_members,
            [members.FIRST_PUSHES, members.LARGE_REPOS],
            large_repos,
        ),
        (
            bursts.track_push_bursts,
            [bursts.PUSH_SLOTS, bursts.PUSH_BURSTS],
            push_bursts,
        ),
        (sessions.track_actor_sessions, [sessions.SESSIONS], actor_sessions),
    ],
)
def test_late_batch_skips_unaffected_partitions(
    spark, warehouse, archive, job, state, by_hand
):
    def generate_pushes(timestamp, repo_id):
        return [
            event(timestamp, actor=actor_id, repo=repo_id) for actor_id in range(1, 13)
        ] * 10

    source = LandingZone(spark, archive)
    first_batch = generate_pushes("2024-03-05", 1)
    late_batch = generate_pushes("2023-11-05", 2)
    job(warehouse, source.land(first_batch))
    with unreadable(
        file for layout in state for file in list_data_files(warehouse, layout.name)
    ):
        result_df = job(warehouse, source.land(late_batch))
    assert to_multiset(result_df) == to_multiset(by_hand(first_batch + late_batch))


def test_late_event_merges_into_multi_day_session(spark, warehouse, archive):
    source = LandingZone(spark, archive)
    job = sessions.track_actor_sessions
    events = [
        event(datetime(2024, 2, 1) + timedelta(minutes=30 * step))
        for step in range(200)
    ]
    job(warehouse, source.land(events[1:]))
    assert to_multiset(job(warehouse, source.land(events[:1]))) == to_multiset(
        actor_sessions(events)
    )


@pytest.mark.parametrize("write", [1, 2, 3])
def test_members_are_counted_once_after_any_interrupted_write(
    spark, warehouse, archive, write
):
    source = LandingZone(spark, archive)
    job = members.track_repo_members
    pushes = [event(datetime(2024, 2, day), actor=day) for day in range(1, 13)]
    with killed_at(Journal, "finish", call=write):
        job(warehouse, source.land(pushes))
    assert to_multiset(
        job(simulate_restart(warehouse), source.stream())
    ) == to_multiset(large_repos(pushes))
    assert to_multiset(
        Table(simulate_restart(warehouse), members.NOTICES).rows()
    ) == to_multiset(large_repos(pushes))


def test_job_with_trigger_interval_runs_until_stopped(spark, warehouse, archive):
    source = LandingZone(spark, archive)
    job_args = warehouse, source.land([event()] * 10), "1 second"
    job_thread = threading.Thread(target=bursts.track_push_bursts, args=job_args)
    job_thread.start()
    while job_thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    query.processAllAvailable()
    assert job_thread.is_alive()
    query.stop()
    job_thread.join()
    assert Table(warehouse, bursts.PUSH_BURSTS).rows().count() == 2
