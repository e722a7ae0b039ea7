"""The statement job: reconcile totals, write one file per eligible holder, and record the results.

Output folder layout:

    statements/               only statement files, one per generated holder, in subfolders if configured
    statements.digest         digest of the input; a run with different input refuses to write to this folder
    runs/<time>/manifest      one row per holder: status, file name, pages, table rows, and file path
    runs/<time>/files         one row per file: whether it was written or kept, its length and its SHA-256
    runs/<time>/issues        totals that do not match their line items; warnings only
    runs/<time>/counts        one row: holders, generated, skipped, errors, issues, exit code
    runs/<time>/failures      the reason for each failed file write, if any
    runs/<time>/altered_text  the characters that could not be rendered unchanged in each holder's PDF, if any
    runs/<time>/held          if configured: holders whose statements are withheld, and the workbook each waits for
    runs/<time>/withdrawn     reissues only: previously issued files that are now void, with their paths
"""

import hashlib
import json
import logging
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerfold.operators import (
    records,
    reissues,
    statement_tables,
    statements,
    validation,
)
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.holds import find_held_holders
from ledgerfold.operators.statements import CONTENT_COLUMNS
from ledgerfold.settings import RunSettings
from ledgerfold.sinks import documents
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sinks.statement_files import CHUNK_SORT_COLUMNS
from ledgerfold.sinks.statement_pdf import SponsorTemplates, build_pdf_renderer
from ledgerfold.sinks.statement_text import build_text_renderer
from ledgerfold.workspace import checkpoint, run_concurrently, write_temp_table

log = logging.getLogger(__name__)


class RunStoppedError(RuntimeError):
    """Raised when a run is cancelled before all its files are written. The run can be resumed."""


@dataclass(frozen=True)
class RunResult:
    """The result of a completed run: its statement `folder`, `manifest`, `counts` and per-file write `outcomes`."""

    folder: str
    manifest: DataFrame
    counts: Row
    outcomes: DataFrame


@dataclass(frozen=True)
class StatementRun:
    """A planned run. Planning assigns each holder's status and file name without writing any statements.

    When statements are withheld, `held` lists the affected holders and `awaited` the pending workbooks.
    """

    plan: DataFrame
    lines: DataFrame
    providers: DataFrame
    settings: RunSettings
    stationery: SponsorTemplates | None = None
    billing: Billing | None = None
    held: DataFrame | None = None
    awaited: DataFrame | None = None

    @classmethod
    def of_billing(
        cls, billing: Billing, providers: DataFrame, settings: RunSettings
    ) -> "StatementRun":
        holders, lines = billing.holders_and_lines()
        plan = statements.plan_statements(
            records.build_accounts_from_lines(holders, lines), settings, clean_ids=True
        )
        return cls(plan, lines, providers, settings, billing=billing)

    @classmethod
    def of_records(
        cls, records_df: DataFrame, providers: DataFrame, settings: RunSettings
    ) -> "StatementRun":
        plan = statements.plan_statements(
            records.build_accounts_from_records(records_df), settings
        )
        return cls(plan, records.explode_printed_lines(records_df), providers, settings)

    def on_stationery(
        self, sponsors: DataFrame, templates: DataFrame, required: bool = False
    ) -> "StatementRun":
        """Return a copy that renders each PDF with the templates of its holder's sponsor.

        If templates are `required`, no PDF is generated for a holder whose sponsor lacks them.
        """
        plan = checkpoint(
            statements.with_sponsors(
                self.plan, sponsors, templates if required else None
            )
        )
        return replace(
            self, plan=plan, stationery=SponsorTemplates(templates, required)
        )

    def holding_back(
        self, register: DataFrame, faulty_df: DataFrame, result_store: RunResultStore
    ) -> "StatementRun":
        """Return a copy that withholds the statements of the holders from `find_held_holders`, and save those holders.

        The run must have been planned from a billing.
        """
        run = self.withholding(find_held_holders(self.billing, register, faulty_df))
        return replace(run, held=result_store.warn("held", run.held), awaited=faulty_df)

    def withholding(self, holds: DataFrame) -> "StatementRun":
        """Return a copy with status 'held' for each holder with a `fault` in `holds`. Others keep their file names."""
        status = F.when(F.isnotnull("fault"), statements.HELD).otherwise(
            F.col("status")
        )
        plan = checkpoint(
            self.plan.join(holds, "holder_id", "left").withColumn("status", status)
        )
        held_df = plan.filter(F.col("status") == statements.HELD).select(holds.columns)
        return replace(self, plan=plan.select(self.plan.columns), held=held_df)

    def without(self, holders: DataFrame) -> "StatementRun":
        """Return a copy that excludes the given holders. The remaining holders keep their file names."""
        plan = checkpoint(self.plan.join(holders, "holder_id", "left_anti"))
        return replace(self, plan=plan, lines=self._lines_of_due(plan))

    @property
    def due(self) -> DataFrame:
        return self.plan.filter(F.col("status") == statements.GENERATED)

    def withdrawn_since(self, previous_run: "StatementRun") -> DataFrame:
        """Return manifest rows for a previous run's files that are not replaced: removed, renamed or no longer due."""
        withdrawn_df = previous_run.due.join(
            self.due, ["holder_id", "file_name"], "left_anti"
        )
        return statements.manifest(withdrawn_df, previous_run.settings).withColumn(
            "status", F.lit(statements.WITHDRAWN)
        )

    def changed_since(self, previous: "StatementRun") -> "StatementRun":
        """Return a copy with only the non-skipped holders whose name, totals or lines differ from a previous run."""
        cond = [
            self.plan[column].eqNullSafe(previous.plan[column])
            for column in CONTENT_COLUMNS
        ]
        plan = checkpoint(
            self.plan.join(previous.plan, cond, "left_anti").filter(
                F.col("status") != statements.SKIPPED
            )
        )
        return replace(self, plan=plan, lines=self._lines_of_due(plan))

    def write(
        self,
        result_store: RunResultStore,
        resume: bool = False,
        stop_before: documents.CancellationCheck | None = None,
    ) -> RunResult:
        """Write the statements, followed by the run's result tables.

        With `resume`, existing files are kept; otherwise they are overwritten. A kept file is rendered again only if
        no earlier attempt recorded its digest.

        Raises `OutputConflictError` if a run with different input has used the folder, and `RunStoppedError` if
        `stop_before` cancels the run (see `write_documents`).
        """
        spark = self.plan.sparkSession
        folder = f"{result_store.output}/{statements.STATEMENT_FOLDER}"
        issues, outcomes = run_concurrently(
            spark,
            lambda: report_issues(validation.find_mismatches(self.plan), result_store),
            lambda: self._write_files(folder, result_store, resume, stop_before),
        )
        if outcomes.stopped:
            raise RunStoppedError(
                f"Stopped with {outcomes.stopped} statements still to write in {folder}"
            )
        if outcomes.remarked:
            altered = self.due.join(outcomes.files.dropna(subset="remark"), "file_name")
            result_store.warn(
                "altered_text",
                altered.select(
                    "holder_id", "file_name", F.col("remark").alias("characters")
                ),
            )

        plan = self.plan
        if outcomes.failed:
            failures = result_store.warn("failures", outcomes.failures())
            is_failed = (F.col("status") == statements.GENERATED) & F.col(
                "outcome"
            ).isNotNull()
            status = F.when(is_failed, statements.WRITE_ERROR).otherwise(
                F.col("status")
            )
            plan = plan.join(failures, "file_name", "left").withColumn("status", status)
        manifest, counts = run_concurrently(
            spark,
            lambda: result_store.keep(
                "manifest", statements.manifest(plan, self.settings)
            ),
            lambda: result_store.note("counts", statements.summarize_run(plan, issues)),
        )
        log.info(
            "%d statements in %s, %d errors", counts.generated, folder, counts.errors
        )
        return RunResult(folder, manifest, counts, outcomes.files)

    def _lines_of_due(self, plan: DataFrame) -> DataFrame:
        due_df = plan.filter(F.col("status") == statements.GENERATED)
        return self.lines.join(due_df, "holder_id", "left_semi").hint("rebalance")

    def _write_files(
        self,
        folder: str,
        result_store: RunResultStore,
        resume: bool,
        stop_before: documents.CancellationCheck | None,
    ) -> documents.WriteResults:
        is_pdf = self.settings.statement_format == "pdf"
        spark = self.plan.sparkSession
        renderer = (
            build_pdf_renderer(self.settings.template, self.stationery)
            if is_pdf
            else build_text_renderer()
        )

        def render(run: StatementRun) -> DataFrame:
            table_rows = statement_tables.table_rows(run.plan, run.lines, run.providers)
            return renderer.pieces(run.due, table_rows, run.settings.year)

        def render_pending() -> tuple[DataFrame, DataFrame | None]:
            if not outcomes_path:
                return render(self), None
            existing = self._kept_files(outcomes_path, folder)
            return (
                render(
                    self.without(
                        self.due.join(existing, "file_name", "left_semi").select(
                            "holder_id"
                        )
                    )
                ),
                existing,
            )

        outcomes_path = resume and result_store.last_marked("files", self._digest)
        digest, (chunks, existing) = run_concurrently(
            spark, lambda: self._digest, render_pending
        )
        documents.claim_folder(spark, folder, digest)
        subfolder = statements.subfolder(self.settings)
        save_outcomes = partial(result_store.keep, "files")
        outcomes = documents.write_documents(
            chunks,
            CHUNK_SORT_COLUMNS,
            folder,
            renderer.assemble,
            resume,
            stop_before,
            subfolder,
            save_outcomes,
            existing,
        )
        result_store.mark("files", digest)
        return outcomes

    def _kept_files(self, outcomes_path: str, folder: str) -> DataFrame:
        """Return the outcomes that an earlier attempt saved at `outcomes_path`, limited to files that still exist."""
        written_df = self.plan.sparkSession.read.parquet(outcomes_path).dropna(
            subset="sha256"
        )
        subfolder = statements.subfolder(self.settings)
        if self.settings.subfolder_levels:
            written_df = written_df.join(
                self.due.select("holder_id", "file_name"), "file_name"
            )
        return write_temp_table(
            documents.filter_existing_files(
                written_df.withColumn("subfolder", subfolder), folder
            ),
            "kept-files",
        )

    @cached_property
    def _digest(self) -> str:
        """A hash of all inputs that determine the files' paths and content, independent of row order."""
        tables = {"due": self.due.select(*CONTENT_COLUMNS), "providers": self.providers}
        options = asdict(self.settings) | {"strict": None}
        del options["hold_incomplete"]
        if self.stationery:
            tables |= {
                "due": self.due.select(*CONTENT_COLUMNS, "sponsor_id"),
                "templates": self.stationery.templates,
            }
            options |= {"templates_required": self.stationery.required}
        row_hash = (
            F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)").alias("hash")
        )
        hashed = [
            df.select(F.lit(name).alias("table"), row_hash)
            for name, df in tables.items()
        ]
        checksums = sorted(
            reduce(DataFrame.union, hashed)
            .groupBy("table")
            .agg(F.count("*"), F.sum("hash"))
            .collect()
        )
        return hashlib.sha256(
            json.dumps([options, checksums], default=repr, sort_keys=True).encode()
        ).hexdigest()


def build_sponsored_run(
    billing: Billing,
    register: DataFrame | None,
    providers: DataFrame,
    settings: RunSettings,
    templates: DataFrame | None = None,
    required: bool = False,
) -> StatementRun:
    """Plan the statements for a billing. If `templates` are given, use those of the sponsors named in the register."""
    if templates is not None and register is None:
        raise ValueError("Templates need a register of the workbooks' sponsors")
    run = StatementRun.of_billing(billing, providers, settings)
    return (
        run
        if templates is None
        else run.on_stationery(billing.sponsors(register), templates, required)
    )


def reissue(
    billing: Billing,
    corrections: DataFrame,
    providers: DataFrame,
    settings: RunSettings,
    result_store: RunResultStore,
) -> DataFrame:
    """Write the statements changed by corrected health sheets, and return their manifest plus the withdrawn files.

    Only holders in the replaced or new sheets are consolidated. This requires IDs in the file names, since otherwise
    a file name depends on all other holders. Given the same settings as the previous run, each new file has the path
    of the file it replaces, and each withdrawn row has the path that the previous run wrote to.
    """
    if not settings.ids_in_names:
        raise ValueError("Statements can be reissued only with IDs in their file names")
    billing_before, billing_after = reissues.get_affected_billing(billing, corrections)
    previous_run, corrected_run = run_concurrently(
        providers.sparkSession,
        lambda: StatementRun.of_billing(billing_before, providers, settings),
        lambda: StatementRun.of_billing(billing_after, providers, settings),
    )
    manifest = corrected_run.changed_since(previous_run).write(result_store).manifest
    return manifest.unionByName(
        result_store.warn("withdrawn", corrected_run.withdrawn_since(previous_run))
    )


def audit_billing(billing: Billing, result_store: RunResultStore) -> DataFrame:
    """Perform a dry run: consolidate and reconcile, log the holder count and the result, and return the issues."""
    holder_count, issues = run_concurrently(
        billing.health_rows.sparkSession,
        billing.holders().count,
        lambda: report_issues(
            validation.find_ledger_mismatches(billing.health_rows), result_store
        ),
    )
    log.info("%d holders; no statements written", holder_count)
    return issues


def report_issues(issues: DataFrame, result_store: RunResultStore) -> DataFrame:
    """Save the mismatched totals and log the reconciliation result. Mismatches never fail a run."""
    return result_store.warn(
        "issues", issues, otherwise="ok, all totals agree with their lines"
    )
