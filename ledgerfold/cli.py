"""The command line: `python -m ledgerfold intake | statements | verify | dental-report | query`.

Every option can also stand in a TOML file given with `--config`; an argument overrides the file.
"""

import argparse
import logging
import threading
import time
import tomllib
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import fields
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold import model
from ledgerfold.frames import require_columns, create_literal_df
from ledgerfold.jobs import workbook_runs
from ledgerfold.jobs.archive import StatementArchive
from ledgerfold.jobs.ledger_runs import LedgerRun
from ledgerfold.jobs.statement_run import RunStoppedError, audit_billing
from ledgerfold.jobs.verification import INTACT, verify_statements
from ledgerfold.jobs.workbook_runs import Workbooks
from ledgerfold.model import PLAN_KINDS
from ledgerfold.operators.headers import LAYOUTS, LayoutsByKind
from ledgerfold.operators.statements import SECTION_TITLES
from ledgerfold.plans import catalog
from ledgerfold.session import build_session
from ledgerfold.settings import (
    REPORT_FORMATS,
    STATEMENT_FORMATS,
    SUBFOLDER_LEVELS,
    RunSettings,
    Template,
)
from ledgerfold.sinks.findings import RunResultStore
from ledgerfold.sources.tables import (
    read_expected_workbooks,
    read_ledgers,
    read_ledger_register,
)
from ledgerfold.sources.workbook_files import list_files, list_folder
from ledgerfold.streaming.workbook_stream import WorkbookIntake

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_STOPPED = 130

Options = dict[str, Any]

_INPUT_MODES = (("workbooks",), ("intake",), ("ledgers",), PLAN_KINDS)
_CONFIG_KEYS = {
    *(field.name for field in fields(RunSettings)),
    *(
        "workbooks",
        "register",
        "ledgers",
        *PLAN_KINDS,
        "tables",
        "providers",
        "templates",
        "without",
    ),
    *("require_templates", "output", "local_cores", "dry_run", "resume", "stop_after"),
    *("inbox", "every", "intake", "archive", "repair"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 for invalid input or a failed statement, 130 if stopped."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    arguments = vars(_build_parser().parse_args(argv))
    try:
        options = _merge_config(arguments)
        _require_option(
            options, "intake" if options["command"] is _run_intake else "output"
        )
        return options["command"](
            spark or build_session(options.get("local_cores")), options
        )
    except (ValueError, OSError, AnalysisException) as exc:
        log.error("%s", exc)
        return EXIT_FAILED
    except (RunStoppedError, KeyboardInterrupt) as exc:
        log.warning("%s. Run again with --resume to go on.", str(exc) or "Interrupted")
        return EXIT_STOPPED


def _build_parser() -> argparse.ArgumentParser:
    # Omit unset options from the parsed arguments so that the config file can supply them.
    no_defaults = {"argument_default": argparse.SUPPRESS}
    common = argparse.ArgumentParser(add_help=False, **no_defaults)
    common.add_argument(
        "-c", "--config", help="TOML file of options, providers and the PDF template"
    )
    common.add_argument("-o", "--output", help="folder for the results")
    common.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )

    run = argparse.ArgumentParser(add_help=False, parents=[common], **no_defaults)
    run.add_argument("--year", type=int, help="the year that is declared")
    run.add_argument(
        "--sheets", nargs="*", metavar="NAME", help="monthly sheets to read, in order"
    )
    run.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        help="fail at a faulty workbook instead of reporting it; the default for single workbooks",
    )
    inputs = run.add_argument_group("input, in one of four forms")
    inputs.add_argument(
        "--workbooks",
        metavar="FOLDER",
        help=".xlsx files whose names start with their ID",
    )
    inputs.add_argument(
        "--intake",
        metavar="FOLDER",
        help="the workbooks that the command `intake` has stored there",
    )
    inputs.add_argument(
        "--ledgers", metavar="FOLDER", help="folder of <kind>_ledger.parquet tables"
    )
    inputs.add_argument(
        "--register",
        metavar="TABLE",
        help="Parquet table of the workbooks expected in such a folder; for ledgers, workbooks.parquet beside them",
    )
    for kind in PLAN_KINDS:
        inputs.add_argument(
            f"--{kind}", metavar="FILE", help=f"one sponsor's {kind} workbook"
        )

    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="Yearly health-plan statements and reports."
    )
    commands = parser.add_subparsers(required=True)

    intake = commands.add_parser(
        "intake",
        help="store arriving workbooks for later runs",
        parents=[common],
        **no_defaults,
    )
    intake.set_defaults(command=_run_intake)
    intake.add_argument(
        "--inbox", metavar="FOLDER", help="where .xlsx files arrive, named by their ID"
    )
    intake.add_argument(
        "--intake", metavar="FOLDER", help="where their rows are stored"
    )
    intake.add_argument(
        "--every", type=float, metavar="MINUTES", help="keep looking, with this pause"
    )

    statements = commands.add_parser(
        "statements",
        help="write one statement per plan holder",
        parents=[run],
        **no_defaults,
    )
    statements.set_defaults(command=_run_statements)
    statements.add_argument(
        "--providers", metavar="TABLE", help="Parquet table of who bills each category"
    )
    statements.add_argument(
        "--templates",
        metavar="TABLE",
        help="Parquet table of each sponsor's PDF stationery",
    )
    statements.add_argument(
        "--require-templates",
        action="store_true",
        help="fail holders whose stationery is lacking",
    )
    statements.add_argument(
        "--without",
        nargs="+",
        choices=PLAN_KINDS[1:],
        help="optional sources to leave out",
    )
    statements.add_argument(
        "--format", dest="statement_format", choices=STATEMENT_FORMATS
    )
    statements.add_argument(
        "--ids-in-names",
        action=argparse.BooleanOptionalAction,
        help="tax IDs in file names",
    )
    statements.add_argument(
        "--subfolder-levels",
        type=int,
        choices=SUBFOLDER_LEVELS,
        help="spread the files over levels of 256 subfolders",
    )
    statements.add_argument(
        "-n", "--dry-run", action="store_true", help="only load, consolidate and check"
    )
    statements.add_argument(
        "--resume", action="store_true", help="keep the files of a stopped run"
    )
    statements.add_argument(
        "--stop-after",
        type=float,
        metavar="MINUTES",
        help="begin no file after this time",
    )
    statements.add_argument(
        "--hold-incomplete",
        action="store_true",
        help="hold back the holders of sponsors with a faulty workbook",
    )
    statements.add_argument(
        "--archive",
        action="store_true",
        help="add what has changed to the output, as an edition",
    )
    statements.add_argument(
        "--repair",
        action="store_true",
        help="also write an archive's damaged files again",
    )

    verify = commands.add_parser(
        "verify",
        help="hold statements against their manifest",
        parents=[common],
        **no_defaults,
    )
    verify.set_defaults(command=_verify)

    report = commands.add_parser(
        "dental-report",
        help="write the beneficiary-by-month report",
        parents=[run],
        **no_defaults,
    )
    report.set_defaults(command=_run_dental_report)
    report.add_argument(
        "--format",
        dest="report_format",
        choices=REPORT_FORMATS,
        help="for workbook input",
    )
    report.add_argument(
        "--hold-incomplete",
        action="store_true",
        help="leave out ledger workbooks that lack a sheet",
    )

    query = commands.add_parser(
        "query",
        help="write the result of a ready-made query as Parquet",
        epilog=catalog.format_query_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        parents=[common],
        **no_defaults,
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    query.add_argument(
        "--tables", metavar="FOLDER", help="folder of the billing tables"
    )
    return parser


def _merge_config(arguments: Options) -> Options:
    """Merge CLI arguments over the config file. An input mode set on the CLI discards other configured modes."""
    if "config" not in arguments:
        return arguments
    with open(arguments["config"], "rb") as file:
        config = tomllib.load(file)
    if unknown := sorted(config.keys() - _CONFIG_KEYS):
        raise ValueError(
            f"Unknown options in {arguments['config']}: {', '.join(unknown)}"
        )
    cli_modes = _get_input_modes(arguments)
    ignored_keys = {
        name
        for mode in _INPUT_MODES
        if cli_modes and mode not in cli_modes
        for name in mode
    }
    return {
        name: value for name, value in config.items() if name not in ignored_keys
    } | arguments


def _get_input_modes(options: Options) -> list[tuple[str, ...]]:
    return [mode for mode in _INPUT_MODES if options.keys() & mode]


def _require_option(options: Options, name: str) -> Any:
    if name not in options:
        raise ValueError(f"--{name} is required")
    return options[name]


def _settings(options: Options) -> RunSettings:
    def build_dataclass(cls: type, values: Options) -> Any:
        kwargs = {
            field.name: values[field.name]
            for field in fields(cls)
            if field.name in values
        }
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in kwargs.items()
            }
        )

    def build_template(values: Options) -> Template:
        image_path = values.get("background")
        return build_dataclass(
            Template,
            values
            | {"background": Path(image_path).read_bytes() if image_path else None},
        )

    _require_option(options, "year")
    modes = _get_input_modes(options)
    if len(modes) != 1:
        raise ValueError(
            "Give the input in exactly one form: --workbooks, --intake, --ledgers or single workbooks"
        )
    base_config = dict(options.get("template", {}))
    sections = base_config.pop("sections", {})
    if unknown := sorted(sections.keys() - SECTION_TITLES):
        raise ValueError(f"A statement has no section {', '.join(unknown)}")
    section_templates = {
        section: build_template(base_config | values)
        for section, values in sections.items()
    }
    defaults = {"strict": modes == [PLAN_KINDS]}
    return build_dataclass(
        RunSettings,
        defaults
        | options
        | {"template": build_template(base_config | {"sections": section_templates})},
    )


def _register(spark: SparkSession, options: Options) -> DataFrame | None:
    """Read the register of expected workbooks. It is optional only for ledger input."""
    if "ledgers" in options and "register" not in options:
        return read_ledger_register(spark, options["ledgers"])
    return read_expected_workbooks(
        spark,
        _require_option(options, "register"),
        "ledger" if "ledgers" in options else "file",
    )


def _build_ledger_run(
    spark: SparkSession,
    options: Options,
    result_store: RunResultStore,
    kinds: Sequence[str],
) -> LedgerRun:
    ledgers = read_ledgers(spark, options["ledgers"], *kinds)
    return LedgerRun(
        ledgers, _settings(options), result_store, _register(spark, options)
    )


def _load_workbooks(
    spark: SparkSession, options: Options, kinds: Sequence[str]
) -> tuple[Workbooks, DataFrame]:
    """Load the workbooks and their register. Single-file input is limited to `kinds`, and the first kind is required."""
    if "intake" in options:
        register = _register(spark, options)
        intake = WorkbookIntake(spark, options["intake"])
        return intake.workbooks(), register
    if "workbooks" in options:
        register = _register(spark, options)
        return list_folder(spark, options["workbooks"]), register
    _require_option(options, kinds[0])
    kind_by_id = {
        workbook_id: kind
        for workbook_id, kind in enumerate(PLAN_KINDS, start=1)
        if kind in kinds and kind in options
    }
    register = create_literal_df(
        spark,
        model.to_ddl(model.REGISTER_SCHEMA),
        [(workbook_id, kind, None) for workbook_id, kind in kind_by_id.items()],
    )
    return (
        list_files(
            spark,
            {workbook_id: options[kind] for workbook_id, kind in kind_by_id.items()},
        ),
        register,
    )


def _load_providers(spark: SparkSession, options: Options) -> DataFrame:
    """Load providers from a Parquet path or inline config. Inline labels and headings default to the section title."""
    provider_config = options.get("providers", {})
    if isinstance(provider_config, str):
        return require_columns(
            spark.read.parquet(provider_config),
            model.PROVIDERS_SCHEMA,
            "The provider table",
        )
    providers = [
        {"category": c, "label": SECTION_TITLES[c], "heading": SECTION_TITLES[c]}
        | provider_config.get(c, {})
        for c in model.PRINTED_CATEGORIES
    ]
    return create_literal_df(
        spark,
        model.to_ddl(model.PROVIDERS_SCHEMA),
        [map(provider.get, model.PROVIDERS_SCHEMA) for provider in providers],
    )


def _load_templates(spark: SparkSession, options: Options) -> DataFrame | None:
    if "templates" not in options:
        return None
    if options.keys() & PLAN_KINDS:
        raise ValueError(
            "--templates needs a folder of workbooks or ledgers with a register of their sponsors"
        )
    return require_columns(
        spark.read.parquet(options["templates"]),
        model.TEMPLATES_SCHEMA,
        "The template table",
    )


def _run_intake(spark: SparkSession, options: Options) -> int:
    intake = WorkbookIntake(spark, options["intake"])
    inbox = _require_option(options, "inbox")
    if "every" in options:
        with suppress(KeyboardInterrupt):
            intake.watch(inbox, threading.Event(), 60 * options["every"])
    else:
        intake.take_in(inbox)
    RunResultStore(spark, intake.folder).warn("quarantine", intake.quarantine())
    return 0


def _run_statements(spark: SparkSession, options: Options) -> int:
    settings = _settings(options)
    if options.get("repair") and not options.get("archive"):
        raise ValueError(
            "--repair needs --archive; any other run writes all its files again anyway"
        )
    deadline = time.time() + 60 * options.get("stop_after", float("inf"))
    kinds = [kind for kind in PLAN_KINDS if kind not in options.get("without", ())]
    result_store = RunResultStore(spark, options["output"])
    providers = _load_providers(spark, options)
    template_args = _load_templates(spark, options), options.get(
        "require_templates", False
    )
    if options.get("dry_run"):
        _run_audit(spark, options, result_store, kinds)
        return 0
    if "ledgers" in options:
        run = _build_ledger_run(spark, options, result_store, kinds).statements(
            providers, *template_args
        )
    else:
        workbook_inputs = _load_workbooks(spark, options, kinds)
        run = workbook_runs.plan_statements(
            *workbook_inputs,
            providers,
            settings,
            result_store,
            *template_args,
            _layouts(kinds),
        )

    def is_past_deadline(_: str) -> bool:
        return time.time() >= deadline

    if options.get("archive"):
        return (
            StatementArchive(spark, result_store.output)
            .issue(run, options.get("repair", False), is_past_deadline)
            .counts.exit_code
        )
    return run.write(
        result_store, options.get("resume", False), is_past_deadline
    ).counts.exit_code


def _layouts(kinds: Sequence[str]) -> LayoutsByKind:
    return {kind: LAYOUTS[kind] for kind in kinds}


def _run_audit(
    spark: SparkSession,
    options: Options,
    result_store: RunResultStore,
    kinds: Sequence[str],
) -> None:
    if "ledgers" in options:
        _build_ledger_run(spark, options, result_store, kinds).audit()
    else:
        ingestion = workbook_runs.validate_workbooks(
            *_load_workbooks(spark, options, kinds),
            _settings(options),
            result_store,
            _layouts(kinds),
        )
        audit_billing(ingestion.billing(), result_store)


def _verify(spark: SparkSession, options: Options) -> int:
    archive = StatementArchive(spark, options["output"])
    files = (
        archive.verify()
        if archive.editions()
        else verify_statements(spark, options["output"])
    )
    invalid_files = RunResultStore(spark, options["output"]).warn(
        "faulty_files", files.filter(F.col("finding") != INTACT)
    )
    return 0 if invalid_files.isEmpty() else EXIT_FAILED


def _run_dental_report(spark: SparkSession, options: Options) -> int:
    settings = _settings(options)
    if "ledgers" in options:
        _build_ledger_run(
            spark, options, RunResultStore(spark, options["output"]), ["dental"]
        ).dental_report()
    else:
        workbook_runs.write_dental_reports(
            *_load_workbooks(spark, options, ["dental"]), options["output"], settings
        )
    return 0


def _run_query(spark: SparkSession, options: Options) -> int:
    query = catalog.get_all_queries()[options["name"]]
    query(spark, _require_option(options, "tables")).write.parquet(options["output"])
    return 0
