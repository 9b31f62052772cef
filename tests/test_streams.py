"""Test the streams, restarting them after each delivery. The malformed payloads are synthetic."""

import os
import time
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from chartloom.streaming import feeds
from chartloom.streaming.current import PersonStream, PrevalenceStream
from chartloom.streaming.ingest import (
    LandingStream,
    OccurrenceStream,
    PatientMatchStream,
)
from chartloom.streaming.monitors import DeliveryMonitor, LandingMonitor
from tests.builders import (
    NOON,
    arrow_table,
    bundle,
    bundle_file,
    condition,
    make_source_df,
    landed,
    patient,
    raw_condition,
    collect_sorted_rows,
    write_files,
)


def after(**offset):
    return NOON + timedelta(**offset)


def feed_and_run_stream(stream, base_dir, *rows, heartbeat=None):
    """Add a file to the feed, process all available input, and return the stream's output rows."""
    feed_dir = base_dir / "feed"
    spark = stream.warehouse.spark
    feed_dir.mkdir(exist_ok=True)
    if rows:
        pq.write_table(
            arrow_table(stream.feed_table, rows), feed_dir / f"{uuid.uuid4()}.parquet"
        )
    if heartbeat:
        feeds.send_heartbeat(spark, str(feed_dir), stream.feed_table, heartbeat)
    stream.follow(feeds.read_packed_feed(spark, str(feed_dir), stream.feed_table))
    return collect_sorted_rows(stream.read())


def delete_last_commit(stream):
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    last_commit = max(
        Path(stream.folder, "progress", "commits").glob("[0-9]*"),
        key=lambda p: int(p.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_landing_stream_writes_first_copy_exactly_once(warehouse, tmp_path):
    stream = LandingStream(warehouse)

    def ingest_files(files):
        stream.follow_folders(write_files(tmp_path / "inbox", files))

    ingest_files({"A+ 1/2.json": bundle(patient("p"))})
    ingest_files(
        {
            "A+ 1/1.json": bundle(patient("p"), condition("c")),
            "A+ 1/cut.json": '{"entry": [',
        }
    )
    delete_last_commit(stream)
    ingest_files({"B/1.json": bundle(patient("p"))})
    assert collect_sorted_rows(stream.read(), "object_path", "file_path") == [
        ("A+ 1/condition/c.json", "A+ 1/1.json"),
        ("A+ 1/patient/p.json", "A+ 1/2.json"),
        ("B/patient/p.json", "B/1.json"),
    ]
    assert collect_sorted_rows(stream.broken_files.read(), "file_path") == [
        ("A+ 1/cut.json",)
    ]


def test_occurrences_are_written_exactly_once_and_unreadable_objects_reported(
    warehouse, tmp_path
):
    stream = OccurrenceStream(warehouse)
    coded_condition = landed(
        "A/condition/c.json", condition("c", code={"coding": [{"code": 7}]})
    )
    truncated_objects = [
        landed("A/condition/x.json", "{"),
        landed("A/patient/p.json", "{"),
    ]
    feed_and_run_stream(stream, tmp_path, coded_condition, *truncated_objects)
    delete_last_commit(stream)
    assert feed_and_run_stream(
        stream, tmp_path, landed("B/condition/c.json", "{}")
    ) == [
        ("A/condition/c.json", "A", "c", "p", "7", None, None),
        ("B/condition/c.json", "B", None, None, None, None, None),
    ]
    assert collect_sorted_rows(stream.skipped()) == [("A/condition/x.json", "A", "{")]


def test_prevalence_is_exact_after_each_micro_batch_and_replay(
    spark, warehouse, tmp_path
):
    concepts_df = make_source_df(
        spark, "concept", [{"concept_code": "A", "concept_name": n} for n in "xxy"]
    )
    stream = PrevalenceStream(warehouse, concepts_df)

    def ingest_conditions(*pairs):
        return feed_and_run_stream(
            stream, tmp_path, *[raw_condition("c", *pair) for pair in pairs]
        )

    assert ingest_conditions(("p", "A"), ("p", "A")) == [
        ("A", "x", 1, 4),
        ("A", "y", 1, 2),
    ]
    ingest_conditions(("p", "A"), ("q", "A"), (None, None))
    delete_last_commit(stream)
    final_rows = ingest_conditions(("q", "A"), ("q", None))
    assert final_rows == [("A", "x", 2, 10), ("A", "y", 2, 5), (None, None, 1, 2)]


def test_late_arriving_older_file_does_not_overwrite_latest_record(warehouse, tmp_path):
    stream = PersonStream(warehouse)
    latest_bundle = bundle(patient("p", gender="male"), patient("p", gender=None))
    feed_and_run_stream(
        stream,
        tmp_path,
        bundle_file("A/new.json", latest_bundle),
        bundle_file("A/cut.json", "{"),
    )
    older_file = bundle_file(
        "Z/old.json", bundle(patient("p", gender="female")), after(days=-9)
    )
    feed_and_run_stream(stream, tmp_path, older_file)
    delete_last_commit(stream)
    assert feed_and_run_stream(stream, tmp_path) == [
        ("p", 0, None, None, "A/new.json", NOON, 3)
    ]


def test_conditions_join_to_patients_arriving_within_24_hours(warehouse, tmp_path):
    stream = PatientMatchStream(warehouse)
    first_delivery = [
        landed("A/condition/early.json", condition("early"), after(microseconds=-1)),
        landed("A/condition/in time.json", condition("in time")),
        landed("B/condition/elsewhere.json", condition("elsewhere")),
    ]
    assert feed_and_run_stream(stream, tmp_path, *first_delivery) == []
    second_delivery = [
        landed("A/patient/p.json", patient("p", gender="male"), after(hours=24)),
        landed(
            "A/condition/next.json",
            condition("next"),
            after(hours=24, microseconds=1_999),
        ),
        landed("A/condition/nobody.json", "{}", after(hours=30)),
    ]
    assert feed_and_run_stream(
        stream, tmp_path, *second_delivery, heartbeat=after(days=4)
    ) == [
        ("A/condition/early.json", None, "p", None, None),
        ("A/condition/in time.json", "A/patient/p.json", "p", "male", 86_400_000),
        ("A/condition/next.json", "A/patient/p.json", "p", "male", -1),
        ("A/condition/nobody.json", None, None, None, None),
        ("B/condition/elsewhere.json", None, "p", None, None),
    ]


def test_hourly_window_is_emitted_after_watermark_passes(warehouse, tmp_path):
    stream = LandingMonitor(warehouse)
    readable_objects = [landed(f"A/patient/{n}.json", "{}") for n in range(19)]
    newest_object = landed("A/encounter/e.json", "", after(hours=48, minutes=59))
    assert feed_and_run_stream(stream, tmp_path, *readable_objects, newest_object) == []
    late_object = landed("A/condition/late.json", "<html>", after(minutes=59))
    first_window = ("A", NOON, 20, 19, 0, 1, False)
    assert feed_and_run_stream(
        stream, tmp_path, late_object, heartbeat=after(hours=50)
    ) == [first_window]
    last_window = ("A", after(hours=48), 1, 0, 0, 1, True)
    assert feed_and_run_stream(stream, tmp_path, heartbeat=after(days=9)) == [
        first_window,
        last_window,
    ]


def test_late_file_merges_two_delivery_sessions(warehouse, tmp_path):
    stream = DeliveryMonitor(warehouse)
    next_session_start = after(minutes=90, microseconds=1)
    files = [
        bundle_file("A/1.json", bundle(patient("p"), {})),
        bundle_file("A/3.json", "{}", after(minutes=60)),
        bundle_file("A/4.json", '{"entry": [1]} tail', next_session_start),
    ]
    assert (
        feed_and_run_stream(
            stream, tmp_path, *files, heartbeat=after(hours=48, minutes=30)
        )
        == []
    )
    late_file = bundle_file("A/2.json", "", after(minutes=30))
    assert feed_and_run_stream(
        stream, tmp_path, late_file, heartbeat=after(days=9)
    ) == [
        ("A", NOON, after(minutes=60), 3, 1, 2),
        ("A", next_session_start, next_session_start, 1, 1, 0),
    ]


def backdate_file(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_old_hidden_and_empty_files_are_processed(warehouse, tmp_path):
    landing_stream, person_stream = streams = LandingStream(warehouse), PersonStream(
        warehouse
    )
    inbox_dir = write_files(tmp_path / "inbox", {"A/new.json": bundle(patient("new"))})
    for stream in streams:
        stream.follow_folders(inbox_dir)
    hidden_files = {
        f"A/_{days}.json": bundle(patient(f"{days} days")) for days in (6, 30)
    }
    write_files(tmp_path / "inbox", hidden_files | {"A/empty.json": ""})
    for days in (6, 30):
        backdate_file(f"{inbox_dir}/A/_{days}.json", days)
    for stream in streams:
        stream.follow_folders(inbox_dir)
    expected_ids = [("30 days",), ("6 days",), ("new",)]
    assert (
        collect_sorted_rows(landing_stream.read(), "id")
        == collect_sorted_rows(person_stream.read(), "person_id")
        == expected_ids
    )
    assert collect_sorted_rows(landing_stream.broken_files.read(), "file_path") == [
        ("A/empty.json",)
    ]


def test_delivery_monitor_counts_empty_files(warehouse, tmp_path):
    inbox_dir = write_files(
        tmp_path / "inbox", {"A/empty.json": "", "B/now.json": "{}"}
    )
    backdate_file(f"{inbox_dir}/A/empty.json", 30)
    stream = DeliveryMonitor(warehouse)
    stream.follow_folders(inbox_dir)
    assert collect_sorted_rows(
        stream.read(), "batch_name", "files", "broken_files"
    ) == [("A", 1, 1)]


def test_old_feed_file_is_read_and_late_rows_are_reported(spark, warehouse, tmp_path):
    stream = PatientMatchStream(warehouse, lateness=timedelta(hours=2))
    feed_and_run_stream(stream, tmp_path, landed("A/patient/p.json", patient("p")))
    late_rows = [
        landed(f"A/condition/{n}.json", condition(n), after(hours=-n)) for n in (2, 3)
    ]
    pq.write_table(
        arrow_table(stream.feed_table, late_rows), tmp_path / "feed" / "old.parquet"
    )
    backdate_file(tmp_path / "feed" / "old.parquet", 30)
    assert (
        stream.follow(
            feeds.read_packed_feed(spark, f"{tmp_path}/feed", stream.feed_table)
        )
        == 1
    )
    assert collect_sorted_rows(stream.read(), "condition_path") == [
        ("A/condition/2.json",)
    ]
