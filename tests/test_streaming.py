"""Tests for streaming jobs with late-arriving data and mid-batch failures."""

import re
from functools import partial
from pathlib import Path

import pytest

from tendertill.errors import SettingsError
from tendertill.functions.settings import SketchSettings
from tendertill.runtime import create_local_dataframe
from tendertill.schemas import TABLE_SCHEMAS
from tendertill.sources import storage
from tendertill.sources.index import StoredIndex
from tendertill.streaming import notices, revenue
from tendertill.streaming.control import await_all
from tendertill.streaming.keyed_table import KeyedTable
from tests.support import (
    assert_rows,
    get_parquet_mtimes,
    write_text_files,
    make_table,
    collect_row_counts,
    stopping,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Append rows to a table's source directory and return a streaming DataFrame over it."""

    def append_rows(table_name, *rows):
        source_path = str(tmp_path / f"{table_name}_feed")
        make_table(spark, table_name, *rows).coalesce(1).write.mode("append").parquet(
            source_path
        )
        return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(source_path)

    return append_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


def run_with_crash_and_restart(start_job, owner, step, after):
    """Run a job with a failure injected at ``owner.step``, then restart it."""
    with stopping(owner, step, after):
        await_all(start_job())
    await_all(start_job())


def test_upserts_replace_rows_and_reads_start_at_latest_snapshot(
    spark, tmp_path, folder
):
    table = KeyedTable(spark, folder, ["key"], snapshot_every=2)
    batches = [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, None)]]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            create_local_dataframe(spark, batches[batch_id], "key string, value int"),
            batch_id,
        )
    write_text_files(
        tmp_path / "out" / "000000000004-changes", {"part-0.parquet": "unfinished"}
    )
    assert_rows(table.read(), [("a", 3), ("b", 2), (None, None)])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("after", [False, True])
def test_late_line_is_counted_exactly_once_after_restart(spark, arrive, folder, after):
    await_all(
        revenue.track_bills(
            arrive("lake_lines", {}, {"line_type": "TENDER"}), folder, 2
        )
    )
    assert_rows(
        revenue.get_bill_table(spark, folder).read(),
        [("S01", "B1", 2, 10, 0, 10, "SETTLED")],
    )

    lines_stream = arrive(
        "lake_lines", {"business_date": "2020-01-01"}, {"bill_no": None}
    )
    run_with_crash_and_restart(
        partial(revenue.track_bills, lines_stream, folder), KeyedTable, "upsert", after
    )
    assert_rows(
        revenue.get_bill_table(spark, folder).read(),
        [("S01", "B1", 3, 20, 0, 10, "UNBALANCED")],
    )


def test_reconciliation_waits_for_both_sources_and_reclassifies_on_late_data(
    spark, arrive, folder
):
    posting = {"month_name": "january", "finance_revenue": "10"}
    batches = [
        ([], [posting], []),
        ([{}], [], [("MATCH",)]),
        ([{}], [], [("INVESTIGATE PIPELINE",)]),
    ]
    for lines, postings, expected in batches:
        streams = arrive("lake_lines", *lines), arrive("finance_ledger", *postings)
        await_all(revenue.track_reconciliation(*streams, 2024, folder))
        assert_rows(
            revenue.get_reconciliation_table(spark, folder)
            .read()
            .select("classification"),
            expected,
        )


def copies(*notice_ids):
    return (
        {"notice_id": notice_id, "body": "one two three four five six"}
        for notice_id in notice_ids
    )


@pytest.mark.parametrize(
    "owner, step", [(StoredIndex, "insert"), (KeyedTable, "upsert")]
)
def test_bucket_sizes_are_correct_after_restart_and_recrawl(
    spark, arrive, folder, owner, step
):
    await_all(notices.track_index(arrive("notices", *copies("A", "B")), folder, cap=2))
    start_job = partial(
        notices.track_index, arrive("notices", *copies("B", "C", "C")), folder, cap=2
    )
    run_with_crash_and_restart(start_job, owner, step, after=True)
    membership_counts = collect_row_counts(
        notices.read_memberships_with_sizes(spark, folder),
        "notice_id",
        "bucket_size",
        "over_cap",
    )
    assert membership_counts == {(notice_id, 3, True): 48 for notice_id in "ABC"}


@pytest.mark.parametrize("owner, step", [(StoredIndex, "insert"), (storage, "publish")])
def test_duplicate_pair_is_emitted_once_when_second_notice_arrives(
    spark, arrive, folder, owner, step
):
    await_all(notices.track_duplicates(arrive("notices", *copies("B", "C")), folder))
    start_job = partial(
        notices.track_duplicates, arrive("notices", *copies("A", "A", "C", "D")), folder
    )
    run_with_crash_and_restart(start_job, owner, step, after=True)
    assert_rows(
        notices.alerts(spark, folder),
        [
            ("B", "C", 1.0, 0),
            *((a, b, 1.0, 1) for a, b in ("AB", "AC", "AD", "BD", "CD")),
        ],
    )


def test_small_batch_prunes_files_and_cleans_up_rdd_checkpoints(
    spark, arrive, folder, monkeypatch
):
    unrelated_notices = (
        {"notice_id": f"N{n}", "body": f"notice {n} of many others"} for n in range(200)
    )
    await_all(
        notices.track_duplicates(
            arrive("notices", *copies("A"), *unrelated_notices), folder, shards=8
        )
    )
    stored_files = {
        path
        for name in ("index", "shingles")
        for path in get_parquet_mtimes(Path(folder, name))
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    scanned_files = set()
    original_read_folders = storage.read_folders

    def read_folders_spy(*args):
        df = original_read_folders(*args)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(storage, "read_folders", read_folders_spy)
    await_all(notices.track_duplicates(arrive("notices", *copies("B")), folder))
    assert_rows(notices.alerts(spark, folder), [("A", "B", 1.0, 1)])
    assert 0 < len(scanned_files) < len(stored_files) / 7
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before


def test_stream_reuses_index_settings_and_rejects_mismatches(spark, arrive, folder):
    def append_short_notice(notice_id):
        return arrive("notices", {"notice_id": notice_id, "body": "two words"})

    bigram_settings = SketchSettings(shingle_words=2)
    await_all(
        notices.track_duplicates(
            append_short_notice("A"), folder, settings=bigram_settings
        )
    )
    notices_stream = append_short_notice("B")
    for start_job in (notices.track_duplicates, notices.track_index):
        with pytest.raises(SettingsError):
            start_job(notices_stream, folder, settings=SketchSettings())
    await_all(notices.track_duplicates(notices_stream, folder))
    assert_rows(notices.alerts(spark, folder), [("A", "B", 1.0, 1)])
