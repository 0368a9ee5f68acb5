"""Incremental secret scanning across all file versions, deduplicated by content.

Each version is identified by its blob, the SHA-256 of its text. The ledger records which rule versions
have scanned each blob and the offsets of their matches; it never stores the secrets themselves. Later
scans process only new content and new or changed rules.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
)

from citegraph.functions.columns import (
    aliased_exprs,
    quote_identifier,
    require_columns,
    sql_array,
)
from citegraph.llm.documents import sanitize_text
from citegraph.llm.spans import match_spans, array_or_empty
from citegraph.operators.joins import lookup_join
from citegraph.runtime.checkpoints import MaterialisedTable, materialise
from citegraph.sources import files

ENTRY_SCHEMA = (
    "blob binary, rules array<bigint>, has_findings boolean, "
    "findings array<struct<rule: bigint, kind: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that reports a secret when its capture ``group`` has at least ``min_length`` characters.

    The span covers the whole match. ``clue`` is a substring of every match, used as a prefilter to skip the regex.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    clue: str = ""

    @property
    def version(self) -> int:
        """A hash of all the rule's fields, so that any change to the rule triggers a rescan."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def findings(self, text: Column) -> Column:
        """Return the rule's leftmost non-overlapping matches that satisfy ``min_length``."""

        def meets_min_length(span: Column) -> Column:
            secret = (
                regexp_extract(span["value"], self.pattern, self.group)
                if self.group
                else span["value"]
            )
            return length(secret) >= self.min_length

        def build_finding(span: Column) -> Column:
            rule_fields = lit(self.version).cast("long").alias("rule"), lit(
                self.kind
            ).alias("kind")
            return struct(
                *rule_fields, span["start"].alias("start"), span["end"].alias("end")
            )

        matches = F.filter(match_spans(text, self.pattern), meets_min_length)
        return array_or_empty(
            text.contains(self.clue), transform(matches, build_finding)
        )


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, min_length=6, group=2),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=20, clue="AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Private key blocks, signed JSON Web Tokens (JWTs) and passwords embedded in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+",
        clue="-----B",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", clue=".eyJ"
    ),
    SecretRule("url_password", r"(?<=://)[^\s/:@]++:[^\s/:@]{3,}+(?=@)", clue="://"),
)


@dataclass(frozen=True)
class SecretScanResult:
    """The findings of a scan and the number of (blob, rule version) pairs it evaluated."""

    findings: DataFrame
    scanned_pairs: int


@dataclass(frozen=True)
class SecretLedger:
    """An append-only Parquet table of scan results at ``path``.

    Entries are self-contained and merged on read, so the ledger stays valid if a scan is interrupted or
    duplicates the work of another scan.
    """

    spark: SparkSession
    path: str

    def scan(
        self,
        versions: DataFrame,
        by: Sequence[str],
        rules: Sequence[SecretRule] = RULES,
    ) -> SecretScanResult:
        """Scan the ``text`` of file versions identified by the key columns ``by``, such as path and commit.

        The findings have one row per input row: ``by``, the hex-encoded ``blob``, and ``spans`` sorted by
        (``start``, ``end``, ``kind``). Null text is treated as the empty blob. Keys may be null or duplicated;
        content is scanned more than once only when rows share both key and text.
        """
        require_columns(versions, [*by, "text"], "the table of versions")
        if not rules:
            raise ValueError("a scan needs at least one rule")
        texts_df = versions.select(
            struct(*map(quote_identifier, by)).alias("name"),
            sanitize_text().alias("text"),
        )
        hashed_df = texts_df.withColumn("blob", unhex(sha2("text", 256)))
        blob_refs_df = materialise(hashed_df.drop("text")).frame

        rule_versions_sql = sql_array(
            sorted({rule.version for rule in rules}), "BIGINT"
        )
        plan = self._plan(blob_refs_df, rule_versions_sql)
        if plan.totals["pairs"]:
            self._record(
                _find_unscanned_blobs(hashed_df, blob_refs_df, plan, rule_versions_sql),
                rules,
            )

        findings_df = (
            self.entries().where("has_findings").selectExpr("blob", "inline(findings)")
        )
        spans = expr("sort_array(collect_set(struct(start, end, kind))) AS spans")
        blob_spans_df = (
            findings_df.where(f"array_contains({rule_versions_sql}, rule)")
            .groupBy("blob")
            .agg(spans)
        )
        key_cols = [
            col("name")[name].alias(name)
            for name in by
            if name.lower() not in ("blob", "spans")
        ]
        result_cols = aliased_exprs(
            blob="lower(hex(blob))", spans="coalesce(spans, array())"
        )
        return SecretScanResult(
            lookup_join(blob_refs_df, blob_spans_df, "blob", "left").select(
                *key_cols, *result_cols
            ),
            plan.totals["pairs"],
        )

    def entries(self) -> DataFrame:
        """Read all ledger entries using `ENTRY_SCHEMA`."""
        paths = (
            [files.escape_glob(self.path)]
            if files.exists(self.spark, self.path)
            else []
        )
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(*paths)

    def _plan(
        self, blob_refs_df: DataFrame, rule_versions_sql: str
    ) -> MaterialisedTable:
        """Find each distinct blob's pending rule versions (``due``) and the key hash of the row to scan (``holder``)."""
        blobs_df = blob_refs_df.groupBy("blob").agg(
            *aliased_exprs(holder="min(xxhash64(name))", copies="count(1)")
        )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(*aliased_exprs(seen="flatten(collect_set(rules))"))
        )
        pending_rules_sql = (
            f"array_except({rule_versions_sql}, coalesce(seen, array())) AS due"
        )
        return materialise(
            blobs_df.join(scanned_df, "blob", "left").selectExpr(
                "blob", "holder", "copies", pending_rules_sql
            ),
            pairs="coalesce(sum(size(due)), 0)",
            new_and_single=f"count_if(copies = 1 AND due = {rule_versions_sql})",
        )

    def _record(self, unscanned_df: DataFrame, rules: Sequence[SecretRule]) -> None:
        rule_findings = [
            array_or_empty(
                array_contains("rules", rule.version), rule.findings(col("text"))
            )
            for rule in rules
        ]
        entries_df = unscanned_df.select(
            "blob", "rules", concat(*rule_findings).alias("findings")
        )
        entries_df.withColumn("has_findings", size("findings") > 0).write.mode(
            "append"
        ).parquet(self.path)


def _find_unscanned_blobs(
    hashed_df: DataFrame,
    blob_refs_df: DataFrame,
    plan: MaterialisedTable,
    rule_versions_sql: str,
) -> DataFrame:
    """Return the text and pending ``rules`` of each blob that still needs scanning.

    Nearly all blobs are new in an initial scan and very few in an incremental one. The common case becomes the
    default and only the exceptions are joined to the texts, keeping the lookup table small in both cases.
    """
    if 2 * plan.totals["new_and_single"] > plan.rows:
        default_rules_sql = rule_versions_sql
        exceptions_df = plan.frame.where(f"copies > 1 OR due != {rule_versions_sql}")
    else:
        default_rules_sql = "array()"
        exceptions_df = plan.frame.where("size(due) > 0")
    planned_df = lookup_join(
        hashed_df, exceptions_df.drop("copies"), "blob", "left", key_source=blob_refs_df
    )
    representatives_df = planned_df.where("holder IS NULL OR holder = xxhash64(name)")
    return representatives_df.selectExpr(
        "blob", "text", f"coalesce(due, {default_rules_sql}) AS rules"
    ).where("size(rules) > 0")
