"""Detect which of a plan's statements have changed since they were last issued, without rendering them."""

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.model import PRINTED_CATEGORIES, PROVIDERS_SCHEMA, TEMPLATES_SCHEMA
from ledgerfold.operators.skew import prepare_for_skew_join
from ledgerfold.operators.statements import (
    CONTENT_COLUMNS,
    SECTIONS,
    WITHDRAWN,
    section_total,
)
from ledgerfold.settings import RunSettings

NEW = "new"
REPLACED = "replaced"


def compute_fingerprints(
    due_statements: DataFrame,
    providers: DataFrame,
    settings: RunSettings,
    templates: DataFrame | None = None,
    templates_required: bool = False,
) -> DataFrame:
    """Return each `holder_id` with a `fingerprint` of all inputs that determine their statement's path and content.

    A provider or sponsor template is hashed only for holders who have that page, and templates are ignored for text
    output. The set of source sheets does not affect the fingerprint; only the resulting figures do.
    """
    is_pdf = settings.statement_format == "pdf"
    provider_digests = providers.agg(
        *[
            _unordered_digest(PROVIDERS_SCHEMA, "category", c)
            for c in PRINTED_CATEGORIES
        ]
    ).first()
    section_digests = [
        (category, F.lit(str(provider_digests[category])))
        for category in PRINTED_CATEGORIES
    ]
    if is_pdf and templates is not None:
        template_digests = F.struct(
            *[
                _unordered_digest(TEMPLATES_SCHEMA, "section", section)
                for section in SECTIONS
            ]
        ).alias("papers")
        due_statements = due_statements.join(
            prepare_for_skew_join(
                templates.groupBy("sponsor_id").agg(template_digests)
            ),
            "sponsor_id",
            "left",
        )
        section_digests += [
            (section, F.col("papers")[section].cast("string")) for section in SECTIONS
        ]
    page_digests = F.array(
        *[
            F.when(section_total(section) > 0, digest)
            for section, digest in section_digests
        ]
    )
    template_config = (
        [asdict(settings.template), templates_required] if is_pdf else None
    )
    output_config = [
        settings.year,
        settings.statement_format,
        settings.subfolder_levels,
        template_config,
    ]
    config_digest = hashlib.sha256(
        json.dumps(output_config, default=repr, sort_keys=True).encode()
    ).hexdigest()
    hash_input = F.struct(
        *CONTENT_COLUMNS,
        F.array_compact(page_digests).alias("pages"),
        F.lit(config_digest).alias("look")
    )
    return due_statements.select(
        "holder_id", F.sha2(F.to_json(hash_input), 256).alias("fingerprint")
    )


def _unordered_digest(schema: dict[str, str], key: str, value: str) -> Column:
    """Return an aggregate expression for an order-independent digest of the rows where `key` equals `value`."""
    row_hash = F.xxhash64(F.to_json(F.struct(*schema))).cast("decimal(28,0)")
    return F.sum(F.when(F.col(key) == value, row_hash)).alias(value)


def filter_valid_files(
    issued_files: DataFrame,
    expected_fingerprints: DataFrame,
    pending_holders: DataFrame,
) -> DataFrame:
    """Return the issued files that have the expected fingerprint or whose holder's figures are still incomplete."""
    unchanged = issued_files.join(expected_fingerprints, ["holder_id", "fingerprint"])
    return issued_files.join(
        unchanged.select("holder_id").union(pending_holders.select("holder_id")),
        "holder_id",
        "left_semi",
    )


def changes(voided_files: DataFrame, written_files: DataFrame) -> DataFrame:
    """Return one row per holder with a new, replaced or withdrawn file, with the old and new paths and totals."""
    previous = voided_files.select(
        "holder_id",
        F.col("path").alias("void_path"),
        F.col("grand_total").alias("void_total"),
    )
    change_type = (
        F.when(F.isnull("void_path"), NEW)
        .when(F.isnull("path"), WITHDRAWN)
        .otherwise(REPLACED)
    )
    joined = written_files.join(previous, "holder_id", "full")
    return joined.select(
        "holder_id",
        change_type.alias("change"),
        "path",
        "grand_total",
        "void_path",
        "void_total",
    )
