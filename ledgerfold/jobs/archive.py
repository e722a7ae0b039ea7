"""Versioned archive of a year's statements, updated incrementally for late months, corrections and new templates.

Each *edition* is a regular statement run in its own directory, covering only the holders whose statement changed:

    editions/0002/statements/   this edition's files; see `statement_run` for the accompanying outputs
    editions/0002/changes       holders whose file was added, replaced or withdrawn, and the invalidated file
    editions/0002/waiting       holders with incomplete data, and the workbook each is waiting for
    editions/0002/sources       the workbooks that bill each holder, or did before an invalid redelivery
    editions/0002/index         every holder's valid file across all editions; written last

The archive is append-only, so any statement previously sent to a holder can still be retrieved. Paths are relative to
the archive root, so the archive can be moved. Concurrent writers are not supported.
"""

import logging
from contextlib import suppress
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.money import TOTAL
from ledgerfold.jobs.statement_run import RunResult, StatementRun
from ledgerfold.jobs.verification import INTACT, verify_listed
from ledgerfold.operators import editions
from ledgerfold.operators.holds import add_previously_billed_holders
from ledgerfold.operators.skew import prepare_for_skew_join
from ledgerfold.operators.statements import GENERATED
from ledgerfold.sinks.batch_tables import SUCCESS_MARKER, Table
from ledgerfold.sinks.documents import OutputConflictError, CancellationCheck
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sources.folders import list_folders_with_marker
from ledgerfold.workspace import qualify_path, run_concurrently, write_temp_table

log = logging.getLogger(__name__)

_FILE_COLUMNS = {"path": "string", "grand_total": TOTAL}
_DIGEST_COLUMNS = {"fingerprint": "string", "sha256": "string"}
INDEX = Table(
    "index",
    {"holder_id": "string", "edition": "int", **_FILE_COLUMNS, **_DIGEST_COLUMNS},
)
SOURCES = Table("sources", {"holder_id": "string", "workbook_id": "bigint"})
WAITING = Table(
    "waiting", {"holder_id": "string", "waits_for": "bigint", "fault": "string"}
)
CHANGES = Table(
    "changes",
    {
        "edition": "int",
        "holder_id": "string",
        "change": "string",
        **_FILE_COLUMNS,
        "void_path": "string",
        "void_total": TOTAL,
    },
)


@dataclass(frozen=True)
class Edition:
    """A committed edition: its `number`, its `changes`, and the run `counts` for holders who had no valid file."""

    number: int
    changes: DataFrame
    counts: Row


class StatementArchive:
    """A directory of editions. After each edition, the valid files match what a full run would have written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def issue(
        self,
        run: StatementRun,
        repair: bool = False,
        stop_before: CancellationCheck | None = None,
    ) -> Edition:
        """Write the new and changed statements as a new edition. `run` must cover *all* holders.

        A holder's previous file is withdrawn if the holder is no longer present, is no longer due a statement, or the
        new statement fails. If the run withholds statements, holders currently or previously billed by an invalid
        workbook keep their file and get no new one. With `repair`, missing or altered files are also invalidated. An
        interrupted edition is not committed; the same run resumes it, and a different run uses the next number.
        """
        template_args = (
            (run.stationery.templates, run.stationery.required)
            if run.stationery
            else ()
        )
        fingerprints = write_temp_table(
            editions.compute_fingerprints(
                run.due, run.providers, run.settings, *template_args
            ),
            "fingerprints",
        )
        issued_files = self.current()
        sources = self.sources()
        waiting_holders = self._scan(WAITING, [])
        if run.awaited is not None:
            waiting_holders = write_temp_table(
                add_previously_billed_holders(run.held, sources, run.awaited),
                "waiting-holders",
            )
        candidate_files = (
            issued_files.join(self._intact(), "holder_id", "left_semi")
            if repair
            else issued_files
        )
        valid_files = write_temp_table(
            editions.filter_valid_files(candidate_files, fingerprints, waiting_holders),
            "valid-statements",
        )
        incremental_run = run if valid_files.isEmpty() else run.without(valid_files)
        number, result = self._write(
            (
                incremental_run
                if run.awaited is None
                else incremental_run.withholding(waiting_holders)
            ),
            stop_before,
        )

        folder = self._edition_folder(number)
        edition = F.lit(number)
        generated_files = result.manifest.filter(F.col("status") == GENERATED).join(
            result.outcomes, "file_name"
        )
        path = F.concat_ws("/", F.lit(folder.removeprefix(f"{self.folder}/")), "path")
        new_entries = INDEX.typed(
            generated_files.join(fingerprints, "holder_id").withColumns(
                {"edition": edition, "path": path}
            )
        )
        invalidated_files = issued_files.join(valid_files, "holder_id", "left_anti")
        changes, *_ = run_concurrently(
            self.spark,
            lambda: CHANGES.write(
                editions.changes(invalidated_files, new_entries).withColumn(
                    "edition", edition
                ),
                folder,
            ),
            lambda: WAITING.write(waiting_holders, folder),
            lambda: SOURCES.write(_get_updated_sources(run, sources), folder),
        )
        INDEX.write(valid_files.unionByName(new_entries), folder)
        log.info(
            "Edition %d is issued; what it changes is listed in %s/%s",
            number,
            folder,
            CHANGES.name,
        )
        return Edition(number, changes, result.counts)

    def current(self, as_of: int | None = None) -> DataFrame:
        """Return each holder's valid file (`edition`, `path`, total, digests) as of the given or latest edition."""
        numbers = [
            number for number in self.editions() if as_of is None or number <= as_of
        ]
        return self._scan(INDEX, numbers[-1:])

    def waiting(self) -> DataFrame:
        """Return the holders withheld by the latest edition, with or without a file, and their `waits_for` workbook."""
        return self._scan(WAITING, self.editions()[-1:])

    def sources(self) -> DataFrame:
        """Return each `holder_id` with every `workbook_id` that the holder's statement depends on."""
        return self._scan(SOURCES, self.editions()[-1:])

    def history(self) -> DataFrame:
        """Return the change log across all editions."""
        return self._scan(CHANGES, self.editions())

    def verify(self) -> DataFrame:
        """Verify each current file, returning its `holder_id`, `path` and `finding` ('intact', 'altered' or 'missing')."""
        return verify_listed(self.current(), self.folder)

    def editions(self) -> list[int]:
        """Return the committed edition numbers in ascending order."""
        committed_folders = list_folders_with_marker(
            f"{self.folder}/editions", f"{INDEX.name}/{SUCCESS_MARKER}"
        )
        return sorted(int(folder.rpartition("/")[2]) for folder in committed_folders)

    def _intact(self) -> DataFrame:
        return write_temp_table(
            self.verify().filter(F.col("finding") == INTACT), "intact-statements"
        )

    def _write(
        self, run: StatementRun, stop_before: CancellationCheck | None
    ) -> tuple[int, RunResult]:
        for number in count(max(self.editions(), default=0) + 1):
            with suppress(OutputConflictError):
                result_store = RunResultStore(self.spark, self._edition_folder(number))
                return number, run.write(
                    result_store, resume=True, stop_before=stop_before
                )

    def _edition_folder(self, number: int) -> str:
        return f"{self.folder}/editions/{number:04d}"

    def _scan(self, table: Table, numbers: list[int]) -> DataFrame:
        return table.scan(
            self.spark,
            (f"{self._edition_folder(number)}/{table.name}" for number in numbers),
        )


def _get_updated_sources(run: StatementRun, previous_sources: DataFrame) -> DataFrame:
    """Return the run's holder-to-workbook mapping, carrying over previous entries for awaited workbooks."""
    if run.billing is None:
        return previous_sources
    if run.awaited is None:
        return run.billing.workbooks()
    retained_sources = previous_sources.join(
        prepare_for_skew_join(run.awaited), "workbook_id", "left_semi"
    )
    return run.billing.workbooks().unionByName(retained_sources).distinct()
