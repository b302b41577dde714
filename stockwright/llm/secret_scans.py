"""Detect and mask credentials across all file versions, scanning each distinct content once.

A blob is a text identified by its SHA-256 hash. The ledger is a directory that records which rule
versions each blob has been scanned with, and the resulting findings. It stores only offsets, never
the secrets. All processing uses native Spark expressions.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.folders import is_complete, list_names, marking_writer, materialize
from stockwright.operators.relational import (
    is_broadcastable,
    skew_join,
    unique_column_name,
)

_LEDGER_SCHEMA = """
    blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: long, secret_start: long, end: long>>
"""
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, secret_start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule based on a Java regex.

    The pattern must never match an empty string, and ``secret_group`` must end where the match
    ends. Non-overlapping matches are found from left to right. Those whose secret is shorter than
    ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule's fields, so editing a rule automatically triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Well-known formats: PEM private keys, signed JWTs, prefixed service tokens and URL credentials.
# A key may contain backslashes, because its newlines are escaped inside JSON or source code.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)",
        1,
        40,
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("service_token", r"(?:gh[pousr]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Incrementally update the ledger and add a ``findings`` column to each file version.

    Each row represents one path at one revision. Only (blob, rule version) pairs missing from the
    ledger are scanned. Each finding has a ``kind`` and the ``start``, ``secret_start`` and ``end``
    offsets of the match, in zero-based code points with an exclusive end. Findings are sorted by
    start offset, then by rule order. Only findings for the given ``rules`` are returned.

    Null text is treated as empty and has no findings. All rows, including duplicates, and all other
    columns are preserved; an existing ``findings`` column is replaced. An interrupted scan adds
    nothing to the ledger. Concurrent runs are safe but may scan some blobs twice.
    """
    spark = versions_df.sparkSession
    rules = list(dict.fromkeys(rules))
    content = F.coalesce(F.col(text_col), F.lit(""))
    content_hash = F.unhex(F.sha2(content, 256))
    blobs_df = versions_df.select(content_hash.alias("blob"), content.alias("text"))
    scanned_df = _scan(_find_unscanned_blobs(blobs_df, ledger_path, rules), rules)
    marking_writer(scanned_df).parquet(f"{ledger_path}/scan-{uuid.uuid4().hex}")

    blob_col = unique_column_name(versions_df, "blob")
    findings_df = materialize(
        _findings_by_blob(read_ledger(spark, ledger_path), rules)
    ).toDF(blob_col, "findings")
    if is_broadcastable(findings_df.select(F.explode("findings"))):
        findings_df = F.broadcast(findings_df)
    hashed_df = versions_df.withColumn(blob_col, content_hash).drop("findings")
    joined_df = skew_join(hashed_df, findings_df, blob_col, "left").drop(blob_col)
    return joined_df.withColumn(
        "findings", F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ``rule_versions`` and ``findings`` of each ``blob`` in each completed scan."""
    if scan_paths := _list_completed_scans(spark, ledger_path):
        return spark.read.schema(_LEDGER_SCHEMA).parquet(*scan_paths)
    return spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)


def mask_secrets(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret with ``mask``, merging overlapping or adjacent secrets into one."""
    # With starts and ends sorted independently, unmasked text lies between an end and the next start.
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), 0)
    gap_ends = F.array_append(
        F.sort_array(findings["secret_start"]), F.length(text) + 1
    )
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("start"), gap_ends.alias("end")),
        lambda gap, index: (gap["end"] > gap["start"]) | (index == 0),
    )

    def extract_gap_text(utf32_bytes: Column, gap: Column) -> Column:
        gap_bytes = F.substr(
            utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(
            F.concat(F.lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32"
        )

    # Fixed-width UTF-32 allows slicing by byte offset, which stays fast when there are many secrets.
    gap_texts = F.transform(
        F.array(F.encode(F.make_valid_utf8(text), "UTF-32")),
        lambda utf32_bytes: F.transform(
            gaps, lambda gap: extract_gap_text(utf32_bytes, gap)
        ),
    )
    return F.when(F.size(findings) > 0, F.array_join(gap_texts[0], mask)).otherwise(
        text
    )


def _list_completed_scans(spark: SparkSession, ledger_path: str) -> list[str]:
    scan_paths = (
        f"{ledger_path}/{name}"
        for name in list_names(spark, ledger_path)
        if name.startswith("scan-")
    )
    return [path for path in scan_paths if is_complete(spark, path)]


def _find_unscanned_blobs(
    blobs_df: DataFrame, ledger_path: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return each distinct blob that needs a scan, with its text and pending ``rule_versions``."""
    spark = blobs_df.sparkSession
    required_versions = F.lit([rule.version for rule in rules])
    if not _list_completed_scans(spark, ledger_path):
        return _deduplicate_blobs(blobs_df).withColumn(
            "rule_versions", required_versions
        )
    seen_df = (
        read_ledger(spark, ledger_path)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
    )
    missing_versions = F.coalesce(
        F.array_except(required_versions, "seen"), required_versions
    ).alias("rule_versions")
    history_df = blobs_df.select("blob").distinct().join(seen_df, "blob", "left")
    pending_df = materialize(
        history_df.select("blob", missing_versions).filter("size(rule_versions) > 0")
    )
    if is_broadcastable(pending_df):
        # A broadcast semi join drops already scanned texts map-side, so they are never shuffled.
        blobs_df = blobs_df.join(
            F.broadcast(pending_df.select("blob")), "blob", "left_semi"
        )
    return blobs_df.dropDuplicates(["blob"]).join(pending_df, "blob")


def _deduplicate_blobs(blobs_df: DataFrame) -> DataFrame:
    """Deduplicate blobs by hash. If few have duplicates, only their texts are shuffled."""
    duplicate_keys_df = materialize(
        blobs_df.groupBy("blob").count().filter("count > 1").select("blob")
    )
    if not is_broadcastable(duplicate_keys_df):
        return blobs_df.dropDuplicates(["blob"])
    unique_df, duplicates_df = (
        blobs_df.join(F.broadcast(duplicate_keys_df), "blob", how)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.dropDuplicates(["blob"]))


def _scan(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs and return their ledger rows. Match lengths are shuffled, never the text."""
    matches = F.flatten(F.array_compact(F.array(*map(_match_lengths, rules))))
    matches_df = blobs_df.select("blob", "rule_versions", F.inline_outer(matches))
    match_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end_offset = F.sum("advance").over(
        match_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    finding = F.struct(
        "rule_version",
        (F.col("end") - F.col("length")).alias("start"),
        (F.col("end") - F.col("secret_length")).alias("secret_start"),
        "end",
    )
    grouped_by_blob = matches_df.withColumn("end", end_offset).groupBy(
        "blob", "rule_versions"
    )
    return grouped_by_blob.agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of a rule's matches, or null if it is not pending or does not match.

    Spark does not expose match offsets, so they are derived by splitting on the pattern. A match's
    ``advance`` is its length plus the length of the text since the previous match.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def compute_lengths(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(part["before"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("length"),
            F.length(part["secret"]).alias("secret_length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & text.rlike(rule.pattern), F.transform(parts, compute_lengths)
    )


def _findings_by_blob(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect each blob's sorted findings for the given rules, omitting blobs with none."""
    findings_df = ledger_df.select("blob", F.inline("findings"))
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    ranked_df = findings_df.withColumn("rank", rank.cast("int")).filter("rank > 0")
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rank", "secret_start", "end"))
    )

    def resolve_kind(finding: Column) -> Column:
        kind = F.element_at(F.lit([rule.kind for rule in rules]), finding["rank"])
        offsets = (
            finding[name].alias(name) for name in ("start", "secret_start", "end")
        )
        return F.struct(kind.alias("kind"), *offsets)

    return ranked_df.groupBy("blob").agg(
        F.transform(sorted_findings, resolve_kind).alias("findings")
    )
