"""Jobs that read ledger tables: statements, reissues, the dry run and the dental report.

A ledger does not reveal that a month is missing; its totals are simply too low. Every run therefore validates its
workbooks against the register before writing any statement or report, and saves those that are absent or lack a sheet
as `faulty_workbooks`. A `strict` run fails if there are any. Otherwise the run continues with the available rows; with
`hold_incomplete`, it covers only the holders whose sponsors have submitted complete data.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.jobs import report_run
from ledgerfold.jobs.statement_run import (
    StatementRun,
    audit_billing,
    reissue,
    build_sponsored_run,
)
from ledgerfold.jobs.workbook_runs import WorkbookRejectedError
from ledgerfold.model import REGISTER_SCHEMA
from ledgerfold.operators import ledger_sheets, reissues
from ledgerfold.operators.consolidation import Billing
from ledgerfold.operators.intake import OK
from ledgerfold.operators.skew import filter_tiles
from ledgerfold.settings import RunSettings
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.workspace import run_concurrently


@dataclass(frozen=True)
class LedgerRun:
    """A run over `ledgers`, keyed by plan kind.

    Without a `register`, the workbooks found in the ledgers are validated against the default sheet list.
    A sheet list in the settings also filters the health and dental ledgers to those sheets.
    """

    ledgers: Mapping[str, DataFrame]
    settings: RunSettings
    record: RunResultStore
    register: DataFrame | None = None
    # The run being corrected and its corrections. Reset by `replace`, since a copy may have other ledgers or sheets.
    _corrects: tuple["LedgerRun", DataFrame] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def statements(
        self,
        providers: DataFrame,
        templates: DataFrame | None = None,
        required: bool = False,
    ) -> StatementRun:
        """Plan the statements, using the sponsors' `templates` if given. Write the result to this run's `record`."""
        if self.settings.hold_incomplete and self.register is None:
            raise ValueError(
                "Statements can be held back only with a register of the expected workbooks"
            )
        run_args = self.register, providers, self.settings, templates, required
        faulty_df, run = self._checked(
            lambda: build_sponsored_run(self._billing, *run_args)
        )
        return (
            run.holding_back(self.register, faulty_df, self.record)
            if self.settings.hold_incomplete
            else run
        )

    def corrected(self, corrections: DataFrame) -> "LedgerRun":
        """Return a new run on the same output, with the corrected health sheets replacing the originals.

        If this run's statements are already planned, the new run re-aggregates only the corrected workbooks.
        """
        ledgers = {
            **self.ledgers,
            "health": reissues.apply_corrections(self.ledgers["health"], corrections),
        }
        corrected_run = replace(
            self,
            ledgers=ledgers,
            record=RunResultStore(self._spark, self.record.output),
        )
        object.__setattr__(corrected_run, "_corrects", (self, corrections))
        return corrected_run

    def reissue(self, corrections: DataFrame, providers: DataFrame) -> DataFrame:
        """Write the statements changed by corrected health sheets.

        A sheet that exists only in the corrections counts as present.
        """
        if self.settings.hold_incomplete:
            raise ValueError(
                "A reissue does not know who was held back. Issue the `corrected` run to an archive"
            )
        self.check(reissues.list_corrected_sheets(self.ledgers["health"], corrections))
        return reissue(
            self._billing,
            self._chosen(corrections),
            providers,
            self.settings,
            self.record,
        )

    def audit(self) -> DataFrame:
        """Perform a dry run and return the totals that do not match their line items."""
        _, issues = self._checked(lambda: audit_billing(self._billing, self.record))
        return issues

    def dental_report(self) -> DataFrame:
        """Export a single report across all workbooks as the run's `dental_report`, and return its rows.

        With `hold_incomplete`, faulty workbooks are excluded entirely so that a missing month does not look unpaid.
        """
        dental_df = self._chosen(self.ledgers["dental"])
        if self.settings.hold_incomplete:
            complete_df = filter_tiles(
                dental_df, self.check().select("workbook_id"), keep=False
            )
            report = report_run.compile_report(complete_df, self.record)
        else:
            _, report = self._checked(
                lambda: report_run.compile_report(dental_df, self.record)
            )
        report_run.publish_report(report, self.record)
        return report

    def short_statements(self) -> DataFrame:
        """Return the holders billed in a workbook with missing sheets, so that their statements can be withheld."""
        return ledger_sheets.find_holders_with_missing_sheets(
            self._billing, self.check()
        )

    def check(self, health_sheets: DataFrame | None = None) -> DataFrame:
        """Save and return the faulty workbooks. In a `strict` run, raise an error for the first one."""
        ledgers = (
            self.ledgers
            if health_sheets is None
            else {**self.ledgers, "health": health_sheets}
        )
        present = ledger_sheets.list_present_sheets(ledgers)
        register = self.register
        if register is None:
            default_sheets = F.lit(None).cast(REGISTER_SCHEMA["sheet_list"])
            register = (
                present.drop("sheet")
                .distinct()
                .withColumn("sheet_list", default_sheets)
            )
        checked = ledger_sheets.check_sheets(
            register.filter(F.col("plan_kind").isin(*ledgers)), present, self.settings
        )
        faulty_df = self.record.warn(
            "faulty_workbooks", checked.filter(F.col("status") != OK)
        )
        if self.settings.strict and (
            fault := faulty_df.orderBy("workbook_id", "plan_kind").first()
        ):
            reason = ", ".join(filter(None, (fault.status, *fault.missing_sheets)))
            raise WorkbookRejectedError(
                f"The {fault.plan_kind} workbook {fault.workbook_id} was rejected: {reason}"
            )
        return faulty_df

    @property
    def _spark(self) -> SparkSession:
        return next(iter(self.ledgers.values())).sparkSession

    def _checked[T](self, prepare: Callable[[], T]) -> tuple[DataFrame, T]:
        """Return the faulty workbooks and the result of `prepare`, which must not publish anything.

        The two run concurrently, except in a `strict` run, where validation goes first because it can abort the run.
        """
        if self.settings.strict:
            return self.check(), prepare()
        return tuple(run_concurrently(self._spark, self.check, prepare))

    def _chosen(self, monthly_df: DataFrame) -> DataFrame:
        return (
            monthly_df.filter(F.col("sheet").isin(*self.settings.sheets))
            if self.settings.sheets
            else monthly_df
        )

    @cached_property
    def _billing(self) -> Billing:
        if self._corrects:
            previous_run, corrections = self._corrects
            return previous_run._billing.corrected(
                self._chosen(self.ledgers["health"]), corrections
            )
        filtered = {
            kind: df if kind == "annual" else self._chosen(df)
            for kind, df in self.ledgers.items()
        }
        return Billing.from_ledgers(
            filtered["health"], filtered.get("dental"), filtered.get("annual")
        )
