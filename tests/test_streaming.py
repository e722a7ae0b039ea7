"""Per-batch tests of how the streaming jobs handle late data and failures. All people and IDs are synthetic."""

import os
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerfold.frames import create_literal_df
from ledgerfold.jobs.running_totals import RunningTotals
from ledgerfold.model import SHEET_KEY
from ledgerfold.sources import workbook_files
from ledgerfold.sources.tables import read_table
from ledgerfold.streaming.dental_stream import StreamingDentalTotals
from ledgerfold.streaming.health_streams import LatestReissues, StreamingHolderTotals
from ledgerfold.streaming.replay import split_by_arrival_time, split_into_sheet_batches
from ledgerfold.streaming.workbook_stream import WorkbookIntake, MissingWorkbookError
from tests.support import make_df, shuffled_rows, collect_tuples, build_xlsx_from_cells
from tests.worked_example import ID, build_example_cell_rows


def deliver(job, table, inbox, *rows):
    """Append rows to the inbox (in a single sheet by default), restart the job, and return its totals."""
    batch_df = make_df(
        job.spark,
        table,
        [{"workbook_id": 1, "sheet_idx": 0, "sheet": "S"} | row for row in rows],
    )
    batch_df.write.mode("append").parquet(str(inbox))
    job.start(
        job.spark.readStream.schema(batch_df.schema).parquet(str(inbox))
    ).awaitTermination()
    return sorted(collect_tuples(job.totals()))


def make_member_row(row_idx, tax_id, relationship=None):
    family_fields = {"family_code": "1", "premium": 10, "relationship": relationship}
    return {
        "row_idx": row_idx,
        "name": f"row {row_idx}",
        "tax_id": tax_id,
    } | family_fields


def test_late_holder_row_reassigns_or_drops_family(spark, tmp_path):
    run_batch = partial(
        deliver,
        StreamingHolderTotals(spark, str(tmp_path / "job")),
        "health_ledger",
        tmp_path / "inbox",
    )
    assert run_batch(make_member_row(3, ID[3])) == [(ID[3], "row 3", 1, 0, 10)]
    assert run_batch(make_member_row(9, ID[9], "Titular")) == [
        (ID[9], "row 9", 1, 0, 20)
    ]
    assert run_batch(make_member_row(5, "malformed", "Titular")) == []


def test_holder_name_falls_back_to_next_family_when_first_is_reassigned(
    spark, tmp_path
):
    run_batch = partial(
        deliver,
        StreamingHolderTotals(spark, str(tmp_path / "job")),
        "health_ledger",
        tmp_path / "inbox",
    )
    assert run_batch(
        make_member_row(5, ID[1]), make_member_row(7, ID[1]) | {"workbook_id": 2}
    ) == [(ID[1], "row 5", 2, 0, 20)]
    assert run_batch(make_member_row(9, ID[1], "Titular")) == [
        (ID[1], "row 9", 2, 0, 30)
    ]
    assert run_batch(make_member_row(8, ID[2], "Titular")) == [
        (ID[1], "row 7", 1, 0, 10),
        (ID[2], "row 8", 1, 0, 30),
    ]


@pytest.mark.parametrize(
    "kind", [StreamingHolderTotals, StreamingDentalTotals, RunningTotals]
)
def test_small_batch_shuffles_totals_once_and_no_historical_rows(spark, tmp_path, kind):
    job, n_families = kind(spark, str(tmp_path)), 30

    def make_family_rows(n):
        section = [
            {"row_idx": 2 * n, "user_id": f"Usuário Responsável: {n}"},
            {"row_idx": 2 * n + 1, "name": "x"},
        ]
        return (
            section
            if kind is StreamingDentalTotals
            else [make_member_row(n, f"{n:011d}") | {"family_code": str(n)}]
        )

    def run_batch(sheet_indices, family_ids):
        rows = [
            row | {"workbook_id": 1, "sheet_idx": sheet_idx}
            for sheet_idx in sheet_indices
            for n in family_ids
            for row in make_family_rows(n)
        ]
        rows = make_df(
            spark,
            "dental_ledger" if kind is StreamingDentalTotals else "health_ledger",
            rows,
        )
        if kind is RunningTotals:
            return job.add(rows)
        with job.next_batch() as batch:
            job.table.write(job.next_totals(job.streamed(rows), batch), batch)

    for sheet_indices in (range(5), range(5, 10)):
        run_batch(sheet_indices, range(n_families))
    with shuffled_rows(spark) as shuffle_sizes:
        run_batch([10], [4])
    assert job.totals().count() == n_families
    assert [size for size in shuffle_sizes if size >= n_families] == [n_families + 1]


def make_workbook(n_rows):
    return build_xlsx_from_cells(build_example_cell_rows("annual")[:n_rows])


@pytest.fixture
def intake(spark, tmp_path):
    return WorkbookIntake(spark, str(tmp_path / "job"))


@pytest.fixture
def send(tmp_path):
    """Return a function that writes a file to the inbox with the given modification time, in epoch seconds."""

    def write_file(name, content, mtime):
        (tmp_path / "inbox").mkdir(exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(content)
        os.utime(tmp_path / "inbox" / name, (mtime, mtime))

    return write_file


@pytest.fixture
def take_in(intake, tmp_path):
    """Return a function that restarts ingestion and reports each workbook's readable flag and stored row count."""

    def run_ingestion():
        intake.take_in(str(tmp_path / "inbox"))
        return sorted(
            collect_tuples(intake.summary(), "workbook_id", "readable", "n_rows")
        )

    return run_ingestion


def test_file_resent_with_same_name_replaces_previous_version(intake, send, take_in):
    assert intake.summary().isEmpty()
    # The corrupt file has the same size as the valid one, so only the modification time distinguishes them.
    send("7.xlsx", bytes(len(make_workbook(6))), 100)
    assert take_in() == [(7, False, 0)]
    send("7.xlsx", make_workbook(6), 200)
    assert take_in() == [(7, True, 6)] and intake.quarantine().isEmpty()
    send("7.xlsx", make_workbook(2), 200)
    assert take_in() == [(7, True, 2)]
    send("7.xlsx", make_workbook(6), 200)
    assert take_in() == take_in() == [(7, True, 6)]
    history = sorted(
        collect_tuples(intake.deliveries(), "scan", "n_rows", "is_current")
    )
    assert history == [(1, 0, False), (2, 6, False), (3, 2, False), (4, 6, True)]


def test_scan_keeps_latest_file_per_workbook_and_quarantines_ties(send, take_in):
    for name, n_rows, mtime in [
        ("1_b", 6, 100),
        ("1_a", 3, 200),
        ("2_a", 6, 100),
        ("2_b", 3, 100),
    ]:
        send(f"{name}.xlsx", make_workbook(n_rows), mtime)
    assert take_in() == [(1, True, 3), (2, False, 0)]


def test_mid_file_crash_commits_nothing_and_deleted_file_does_not_block_recovery(
    tmp_path, send, take_in, monkeypatch
):
    original_share_rows = workbook_files.share_rows

    def failing_share_rows(*args):
        yield from original_share_rows(*args)
        if args[0] == 2:
            raise RuntimeError("made-up crash")

    for workbook_id in (1, 2, 3):
        send(f"{workbook_id}.xlsx", make_workbook(6), 100)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(workbook_files, "share_rows", failing_share_rows)
        take_in()
    (tmp_path / "inbox" / "3.xlsx").unlink()
    assert take_in() == [(1, True, 6), (2, True, 6), (3, False, 0)]
    send("3.xlsx", make_workbook(6), 100)
    assert take_in() == [(1, True, 6), (2, True, 6), (3, True, 6)]


def test_each_incoming_file_is_logged_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = WorkbookIntake(spark, str(tmp_path / "job"))
    valid_xlsx = build_xlsx_from_cells(build_example_cell_rows("annual"))
    inbox.mkdir()
    (inbox / "1.xlsx").write_bytes(valid_xlsx)
    job.take_in(str(inbox))
    late_files = {
        "2_old.xlsx": valid_xlsx,
        "3.xlsx": b"",
        "4.xls": b"made-up legacy bytes",
        "5_Fatura saúde.xlsx": valid_xlsx,
    }
    for name, content in late_files.items():
        (inbox / name).write_bytes(content)
    os.utime(inbox / "2_old.xlsx", (0, 0))
    job.take_in(str(inbox))
    job.take_in(str(inbox))
    actual = sorted(collect_tuples(job.summary(), "workbook_id", "readable", "n_rows"))
    assert actual == [
        (1, True, 6),
        (2, True, 6),
        (3, False, 0),
        (4, False, 0),
        (5, True, 6),
    ]
    assert sorted(collect_tuples(job.quarantine(), "workbook_id")) == [(3,), (4,)]
    with pytest.raises(MissingWorkbookError, match="Workbook 6"):
        job.require_logged(create_literal_df(spark, "workbook_id bigint", [[5], [6]]))


def test_late_section_marker_reassigns_subsequent_rows(spark, tmp_path):
    def make_marker_row(row_idx, name):
        return {"row_idx": row_idx, "user_id": f"Usuário Responsável: {name}"}

    def make_charge_row(row_idx, amount):
        return {"row_idx": row_idx, "name": "x", "amount": amount}

    run_batch = partial(
        deliver,
        StreamingDentalTotals(spark, str(tmp_path / "job")),
        "dental_ledger",
        tmp_path / "inbox",
    )
    assert run_batch(
        make_charge_row(1, 1),
        make_marker_row(2, "A"),
        make_charge_row(4, 10),
        make_charge_row(50_000, 100),
    ) == [("A", "", 2, 110)]
    assert run_batch(make_marker_row(5, "B"), make_charge_row(6, None)) == [
        ("A", "", 1, 10),
        ("B", "", 2, 100),
    ]
    assert run_batch(make_marker_row(0, "B"), make_marker_row(3, "C")) == [
        ("B", "", 3, 101),
        ("C", "", 1, 10),
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (StreamingHolderTotals, (ID[1], "row 0", 1, 0, 30)),
        (LatestReissues, (1, 0, 1, 1, 3, 30)),
    ],
)
def test_batches_are_applied_exactly_once_across_crashes(
    spark, tmp_path, kind, expected
):
    class CrashingJob(kind):
        """A job that fails immediately before or after committing a batch."""

        @contextmanager
        def next_batch(self):
            with super().next_batch() as batch:
                yield batch
                assert self.crash != "before"
            assert self.crash != "after"

    job = CrashingJob(spark, str(tmp_path / "job"))
    run_batch = partial(deliver, job, "health_reissues", tmp_path / "inbox")
    for row_idx, crash_point in enumerate(["before", "after"]):
        job.crash = crash_point
        with pytest.raises(StreamingQueryException):
            run_batch(make_member_row(row_idx, ID[1]) | {"revision": 1})
    job.crash = None
    assert run_batch(make_member_row(2, ID[2]) | {"revision": 1}) == [expected]


def test_replay_emits_all_rows_once_and_in_order(spark, odd_dir):
    ledger_df = read_table(spark, odd_dir, "health_ledger")
    arrival_batches = [
        sorted(collect_tuples(batch, "received_at"))
        for batch in split_by_arrival_time(ledger_df)
    ]
    assert len(arrival_batches) == 3 and all(arrival_batches)
    assert sum(arrival_batches, []) == sorted(collect_tuples(ledger_df, "received_at"))

    def summarize_sheets(df):
        summary_df = df.groupBy(*SHEET_KEY).agg(
            F.max("received_at").alias("complete_at"), F.count("*").alias("n_rows")
        )
        return sorted(collect_tuples(summary_df, "complete_at", *SHEET_KEY, "n_rows"))

    sheet_batches = [
        summarize_sheets(batch) for batch in split_into_sheet_batches(ledger_df)
    ]
    assert len(sheet_batches) == 3 and all(sheet_batches)
    assert sum(sheet_batches, []) == summarize_sheets(ledger_df)
