"""Render statements as A4 PDF files.

Spark expressions generate the content stream of each PDF page. Python only wraps a file's pages in the
objects and cross-reference table that the format requires. Coordinates are in points from the lower left corner.
"""

import re
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.text import concat_text, to_single_line, or_empty
from ledgerfold.operators.skew import hash_salt, with_group_aggregates
from ledgerfold.operators.statement_tables import LAYOUT_COLUMNS
from ledgerfold.operators.statements import section_title
from ledgerfold.settings import Template
from ledgerfold.sinks.statement_files import StatementRenderer
from ledgerfold.workspace import checkpoint

PAGE_WIDTH, PAGE_HEIGHT = 595, 842
LEFT, RIGHT = 40, 555
LETTERHEAD_TOP = 800
TITLE_Y = 690
HOLDER_Y = 630
TABLE_TOP = 570
CLOSING_TOP = 140
FOOTER_Y = 30
LINE_HEIGHT, ROW_HEIGHT = 16, 20
NAME_X = 45
CODE_X = 345
CODE_END = 460
AMOUNT_END = 550
ROWS_PER_CHUNK = 20
FILES_PER_LOT = 128
TABLE_FONT_SIZE = 9
MAX_LINE_CHARS = 85

_REGULAR, _BOLD = "F1", "F2"
# Helvetica glyph widths in ems: a digit, a period or comma, and a conservative average for uppercase letters.
_DIGIT_EM = 0.556
_SEPARATOR_EM = 0.278
_CAPITAL_EM = 0.72

_FONT_TEMPLATE = "<</Type/Font/Subtype/Type1/BaseFont/{}/Encoding/WinAnsiEncoding>>"
_FONT_RESOURCES = f"/Font<</{_REGULAR}{_FONT_TEMPLATE.format('Helvetica')}/{_BOLD}{_FONT_TEMPLATE.format('Helvetica-Bold')}>>"
# The standard PDF fonts only support the characters in this code page.
_ENCODING = "cp1252"
_UNSUPPORTED_CHAR_PATTERN = re.compile(
    f"[^{re.escape(bytes(range(256)).decode(_ENCODING, 'ignore'))}]"
)
_MAX_FALLBACK_CHARS = 3
# Maximum width of lowercase letters, digits and common punctuation. Uppercase, wide glyphs and fallback text add to it.
_BASE_CHAR_WIDTH_EM = 0.611
_EXTRA_CHAR_WIDTHS_EM = {
    r"[\p{Lu}&©®]": 0.167,
    "[MWmw@%ÆæŒœ¼½¾—…‰™]": 0.41,
    r"[^\x00-\xff\p{Mn}–—‘’“”]": 1.9,
}
_JPEG_START, _JPEG_END = b"\xff\xd8", b"\xff\xd9"


@dataclass(frozen=True)
class SponsorTemplates:
    """Each sponsor's `letterhead`, `closing` and `background` per `section`.

    If `required` is set, only the sponsor's values are used. Otherwise missing values fall back to the run's template.
    """

    templates: DataFrame
    required: bool = False


class InvalidImageError(ValueError):
    """Raised when image data is not a JPEG that can be embedded in a PDF."""


def build_pdf_renderer(
    template: Template, stationery: SponsorTemplates | None = None
) -> StatementRenderer:
    """Build a PDF renderer that selects templates by the holder's `sponsor_id`. Invalid sponsor images are skipped."""
    for candidate in (template, *template.sections.values()):
        if candidate.background:
            build_image_object(candidate.background)
    batch_statements = partial(
        _batch_by_sponsor, template=template, stationery=stationery
    )
    return StatementRenderer(
        ROWS_PER_CHUNK, _render_row(), _render_chunk(), assemble_pdf, batch_statements
    )


def _batch_by_sponsor(
    due: DataFrame, template: Template, stationery: SponsorTemplates | None
) -> tuple[DataFrame, DataFrame]:
    """Split each sponsor's statements into batches, so page templates are rendered and shuffled once per batch."""

    def resolve_by_section(get_value: Callable[[Template], str | bytes]) -> Column:
        overrides = [
            F.when(F.col("section") == section, get_value(t))
            for section, t in template.sections.items()
        ]
        return F.coalesce(*overrides, F.lit(get_value(template)))

    sponsor_id = F.col("sponsor_id") if stationery else F.lit(None).cast("bigint")
    sponsor_key = or_empty(sponsor_id.cast("string"))
    keyed_df = due.select(
        *LAYOUT_COLUMNS, sponsor_id.alias("sponsor_id"), sponsor_key.alias("sponsor")
    )
    counted_df = with_group_aggregates(
        keyed_df, ["sponsor"], hash_salt("holder_id"), F.count("*").alias("n_files")
    )
    bucket = F.pmod(F.xxhash64("holder_id"), F.ceil(F.col("n_files") / FILES_PER_LOT))
    due = checkpoint(
        counted_df.withColumn("lot", concat_text(F.col("sponsor"), "/", bucket))
    )

    templates_df = due.select(
        "lot", "sponsor_id", F.explode("page_list.section").alias("section")
    ).distinct()
    template_cols = {
        "letterhead": resolve_by_section(lambda t: "\n".join(t.letterhead)),
        "closing": resolve_by_section(lambda t: "\n".join(t.closing)),
        "background": resolve_by_section(lambda t: t.background or b""),
    }
    if stationery:
        join_keys = ["sponsor_id", "section"]
        templates_df = templates_df.join(
            stationery.templates.select(*join_keys, *template_cols), join_keys, "left"
        )
        template_cols = (
            {}
            if stationery.required
            else {
                name: F.coalesce(name, default)
                for name, default in template_cols.items()
            }
        )
    templates_df = templates_df.withColumns(
        template_cols | {"title": resolve_by_section(lambda t: t.title)}
    )
    return due, templates_df.select("lot", _render_page_template().alias("piece"))


def _draw(
    text: Column,
    x: Column | int,
    y: Column | int,
    size: int,
    font: Column | str,
    width: Column,
) -> Column:
    """Build the PDF commands that draw one line of text, scaled to `width` percent of its natural width."""
    escaped = F.regexp_replace(to_single_line(text), r"[\\()]", r"\\$0")
    return concat_text(
        "BT/",
        font,
        f" {size} Tf ",
        width,
        " Tz ",
        x,
        " ",
        y,
        " Td(",
        escaped,
        ")Tj ET\n",
    )


def _draw_left_aligned(
    text: Column | str,
    x: int,
    y: Column | int,
    size: int,
    font: Column | str = _REGULAR,
    end: int = RIGHT,
) -> Column:
    """Draw text starting at `x`, scaled down horizontally if it would overflow `end`."""
    text = F.lit(text)
    max_scale = F.floor(
        F.try_divide(F.lit(100 * (end - x) / size), _estimate_max_width_em(text))
    )
    return _draw(text, x, y, size, font, F.least(max_scale, F.lit(100)))


def _estimate_max_width_em(text: Column) -> Column:
    """Return an upper bound on the text's width in ems, valid for both fonts."""
    extra_widths = [
        extra_em * F.regexp_count(text, F.lit(pattern))
        for pattern, extra_em in _EXTRA_CHAR_WIDTHS_EM.items()
    ]
    return sum(extra_widths, _BASE_CHAR_WIDTH_EM * F.length(text))


def _render_row() -> Column:
    bottom = TABLE_TOP - ((F.col("row_no") - 1) % ROWS_PER_CHUNK + 1) * ROW_HEIGHT
    baseline = bottom + 7
    font = F.when(F.col("kind") == "line", _REGULAR).otherwise(_BOLD)
    amount = F.col("col3")
    n_wide_chars = F.length(F.translate(amount, "-., ", ""))
    wide_char_em = F.when(F.col("kind") == "heading", _CAPITAL_EM).otherwise(_DIGIT_EM)
    amount_x = (
        AMOUNT_END
        - (
            n_wide_chars * wide_char_em
            + (F.length(amount) - n_wide_chars) * _SEPARATOR_EM
        )
        * TABLE_FONT_SIZE
    )
    return F.concat(
        _draw_left_aligned(
            F.col("col1"), NAME_X, baseline, TABLE_FONT_SIZE, font, end=CODE_X
        ),
        _draw_left_aligned(
            F.col("col2"), CODE_X, baseline, TABLE_FONT_SIZE, font, end=CODE_END
        ),
        _draw(
            amount,
            amount_x.cast("decimal(6,1)"),
            baseline,
            TABLE_FONT_SIZE,
            font,
            F.lit(100),
        ),
        _draw_horizontal_line(bottom),
    )


def _draw_horizontal_line(y: Column) -> Column:
    return concat_text(f"{LEFT} ", y, f" m {RIGHT} ", y, " l S\n")


def _draw_wrapped_text(
    text: Column, top: int, bottom: int, size: int, font: str = _REGULAR
) -> Column:
    """Draw word-wrapped text, reducing the line spacing if it would overflow `bottom`."""
    lines = F.regexp_extract_all(
        text,
        F.lit(rf"(?m)^$|\S.{{0,{MAX_LINE_CHARS}}}(?!\S)|\S{{1,{MAX_LINE_CHARS}}}"),
        0,
    )
    line_height = F.least(
        F.lit(LINE_HEIGHT), F.try_divide(F.lit(top - bottom), F.size(lines))
    )
    commands = F.transform(
        lines,
        lambda line, i: _draw_left_aligned(
            line, LEFT, top - F.ceil(i * line_height), size, font
        ),
    )
    return F.array_join(commands, "")


def _render_page_template() -> Column:
    """Render the content shared by all pages of a `section`: its `background` and its `head` and `closing` commands."""
    letterhead = _draw_wrapped_text(
        or_empty("letterhead"), LETTERHEAD_TOP, TITLE_Y + LINE_HEIGHT, 11, _BOLD
    )
    header = F.concat(
        letterhead, _draw_left_aligned(F.col("title"), LEFT, TITLE_Y, 12, _BOLD)
    )
    closing = _draw_wrapped_text(
        or_empty("closing"), CLOSING_TOP, FOOTER_Y + LINE_HEIGHT, 10
    )
    return F.struct(
        "section", "background", header.alias("head"), closing.alias("closing")
    )


def _render_chunk() -> Column:
    """Render one PDF page as a struct of its `section` and its `body` and `footer` commands."""
    body = F.concat_ws(
        "",
        _draw_left_aligned(
            F.col("header_year"), LEFT, TITLE_Y - LINE_HEIGHT, 12, _BOLD
        ),
        _draw_left_aligned(
            concat_text("NOME: ", F.col("header_name")), LEFT, HOLDER_Y, 11
        ),
        _draw_left_aligned(
            concat_text("CPF: ", F.col("header_id")), LEFT, HOLDER_Y - LINE_HEIGHT, 11
        ),
        _draw_horizontal_line(F.lit(TABLE_TOP)),
        "table",
    )
    footer = _draw_left_aligned(
        concat_text(
            section_title(), " (", F.col("leaf_no"), "/", F.col("n_leaves"), ")"
        ),
        LEFT,
        FOOTER_Y,
        8,
    )
    return F.struct("section", body.alias("body"), footer.alias("footer"))


def build_image_object(jpeg: bytes) -> bytes:
    """Wrap a JPEG in a PDF image object. The data is embedded as is, but PDF needs its dimensions and colour space."""
    offset = 2
    while jpeg.startswith(_JPEG_START) and offset + 10 <= jpeg.rfind(_JPEG_END):
        marker, length, bit_depth, height, width, n_components = struct.unpack_from(
            ">HHBHHB", jpeg, offset
        )
        if (
            0xFFC0 <= marker <= 0xFFC2
            and n_components in (1, 3)
            and bit_depth == 8
            and height
            and width
        ):
            colour_space = "DeviceGray" if n_components == 1 else "DeviceRGB"
            image_entries = f"/Subtype/Image/Width {width}/Height {height}/ColorSpace/{colour_space}/BitsPerComponent 8"
            return _build_stream_object(f"{image_entries}/Filter/DCTDecode", jpeg)
        offset += 2 + length
    raise InvalidImageError(
        "The template's background must be a whole, grey or RGB JPEG picture"
    )


def _build_stream_object(entries: str, content: bytes) -> bytes:
    return (
        f"<<{entries}/Length {len(content)}>>\nstream\n".encode()
        + content
        + b"\nendstream"
    )


def get_fallback_text(character: str) -> str:
    """Transliterate a character that the fonts do not support to its base letters, or '?' for non-Latin scripts."""

    def to_base_letter(char: str) -> str:
        latin_match = re.match(
            r"LATIN \w+ LETTER (?:DOTLESS )?([A-Z])\b", unicodedata.name(char, "")
        )
        return (
            (latin_match[1].lower() if char.islower() else latin_match[1])
            if latin_match
            else "?"
        )

    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(char)
    )
    fallback = _UNSUPPORTED_CHAR_PATTERN.sub(
        lambda match: to_base_letter(match[0]), unaccented
    )
    return fallback if len(fallback) <= _MAX_FALLBACK_CHARS else "?"


def assemble_pdf(pieces: Iterable[Mapping], file: BinaryIO) -> str | None:
    """Write a PDF from page templates followed by pages. Return the characters replaced with fallback text, if any."""
    # Object 1, the page tree, is written last, once all pages are known.
    offsets = {1: 0}

    def write_object(body: bytes, object_id: int | None = None) -> int:
        object_id = object_id or len(offsets) + 1
        offsets[object_id] = file.tell()
        file.write(b"%d 0 obj\n%s\nendobj\n" % (object_id, body))
        return object_id

    @cache
    def embed_background(jpeg: bytes | None) -> str:
        try:
            image_ids.append(write_object(build_image_object(jpeg or b"")))
        except InvalidImageError:
            return ""
        return f"q {PAGE_WIDTH} 0 0 {PAGE_HEIGHT} 0 0 cm/Paper{image_ids[-1]} Do Q\n"

    file.write(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    templates = {}
    image_ids = []
    page_ids = []
    replaced_chars = set()
    for piece in pieces:
        template = templates.setdefault(piece["section"], piece)
        if piece is template:
            continue
        layers = (
            embed_background(template["background"]),
            template["head"],
            piece["body"],
            template["closing"],
            piece["footer"],
        )
        commands = unicodedata.normalize("NFC", "".join(layers))
        replaced_chars.update(_UNSUPPORTED_CHAR_PATTERN.findall(commands))
        sanitized = _UNSUPPORTED_CHAR_PATTERN.sub(
            lambda match: re.sub(r"[\\()]", r"\\\g<0>", get_fallback_text(match[0])),
            commands,
        )
        encoded = sanitized.encode(_ENCODING)
        content_id = write_object(
            _build_stream_object("/Filter/FlateDecode", zlib.compress(encoded))
        )
        page_ids.append(
            write_object(b"<</Type/Page/Parent 1 0 R/Contents %d 0 R>>" % content_id)
        )
    page_refs = " ".join(f"{page_id} 0 R" for page_id in page_ids)
    image_refs = "".join(f"/Paper{image_id} {image_id} 0 R" for image_id in image_ids)
    inherited_attrs = f"/MediaBox[0 0 {PAGE_WIDTH} {PAGE_HEIGHT}]/Resources<<{_FONT_RESOURCES}/XObject<<{image_refs}>>>>"
    write_object(
        f"<</Type/Pages/Count {len(page_ids)}/Kids[{page_refs}]{inherited_attrs}>>".encode(),
        object_id=1,
    )
    catalog_id = write_object(b"<</Type/Catalog/Pages 1 0 R>>")

    xref_offset = file.tell()
    xref_size = len(offsets) + 1
    file.write(b"xref\n0 %d\n0000000000 65535 f \n" % xref_size)
    file.write(b"".join(b"%010d 00000 n \n" % offset for offset in offsets.values()))
    file.write(
        b"trailer\n<</Size %d/Root %d 0 R>>\nstartxref\n%d\n%%%%EOF\n"
        % (xref_size, catalog_id, xref_offset)
    )
    return "".join(sorted(replaced_chars)) or None
