"""Run configuration: the year, the sheets to process, and statement naming and formatting."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

STATEMENT_FORMATS = ("txt", "pdf")
REPORT_FORMATS = ("csv", "xlsx")
SUBFOLDER_LEVELS = range(4)


@dataclass(frozen=True)
class Template:
    """PDF page template: the static text on every page and an optional JPEG background.

    `sections` overrides the template for the pages of a given section, such as 'summary' or 'dental'.
    """

    letterhead: tuple[str, ...] = ()
    title: str = "COMPROVANTE DE DESPESAS MÉDICAS"
    closing: tuple[str, ...] = (
        "Guarde este comprovante para a sua declaração de imposto de renda.",
    )
    background: bytes | None = field(default=None, repr=False)
    sections: Mapping[str, "Template"] = field(default_factory=dict)


@dataclass(frozen=True)
class RunSettings:
    """Options for a statement or report run.

    `sheets`, if given, overrides every workbook's own sheet list. If neither is set, the workbook is expected to
    have the twelve monthly sheets of `year`. A `strict` run aborts on a rejected workbook and writes only the
    rejection reason. With `hold_incomplete`, statements are withheld only for the holders of that workbook's sponsor,
    and a dental report excludes that workbook.

    By default, all statements are written to a single directory. `subfolder_levels` distributes them across that many
    levels of subdirectories, with a fan-out of 256 per level.
    """

    year: int
    sheets: tuple[str, ...] | None = None
    strict: bool = False
    ids_in_names: bool = True
    subfolder_levels: int = 0
    statement_format: str = "txt"
    report_format: str = "csv"
    template: Template = Template()
    hold_incomplete: bool = False

    def __post_init__(self) -> None:
        if self.sheets is not None and not self.sheets:
            raise ValueError("The sheet list is empty")
        duplicates = [
            sheet for sheet, count in Counter(self.sheets).items() if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"Sheets listed twice would be billed twice: {', '.join(duplicates)}"
            )
        if self.subfolder_levels not in SUBFOLDER_LEVELS:
            raise ValueError(
                f"There can be 0 to {SUBFOLDER_LEVELS[-1]} levels of subfolders"
            )
        if self.statement_format not in STATEMENT_FORMATS:
            raise ValueError(
                f"The statement format must be one of {', '.join(STATEMENT_FORMATS)}"
            )
        if self.report_format not in REPORT_FORMATS:
            raise ValueError(
                f"The report format must be one of {', '.join(REPORT_FORMATS)}"
            )
