"""Secrets in text, told apart by who else holds them.

Candidates (values assigned to a password, token or key; access key ids; long hex
strings; tokens with a vendor's prefix) are found with built-in regular
expressions. Each candidate's hash is then counted over the whole corpus by
distinct repository and owner: a value that many owners hold is an example copied
from documentation, one that a single owner holds may be a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.common import count_kind, evaluated_once, filled, joined_spans, stored
from admitflow.sources.tables import read_table

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"(AKIA)([A-Z0-9]+)"
HEX = r"()([0-9a-f]{16,})"
# Prefixes that code hosts, chat and payment services give to their tokens.
VENDOR = r"(?<![A-Za-z0-9_])(ghp_|gho_|ghs_|glpat-|xoxb-|xoxp-|sk_live_|rk_live_)([A-Za-z0-9-]{20,})"

KINDS = ("assign", "access", "hex", "vendor")
BASE_KINDS = KINDS[:3]
#: Matches whose spans are listed together. Adding to a list copies it, so lists are kept short.
MATCHES_A_LIST = 100

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def spans_of(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of `pattern` in code points whose `group` has `least` characters or more.

    The text between the matches comes from splitting by the same pattern, so a
    running sum of lengths gives each match's offset. The matches are gone through in
    lists of `MATCHES_A_LIST`, which are joined in the end.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            piece["value"].alias("value"),
        )
        long_enough = F.coalesce(F.length(piece["value"]) >= least, F.lit(False))
        found = F.when(long_enough, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def list_spans(pieces: Column) -> Column:
        def next_list(lists: Column, first: Column) -> Column:
            return F.aggregate(
                F.slice(pieces, first, F.lit(MATCHES_A_LIST)),
                F.struct(lists["at"].alias("at"), none.alias("found")),
                step,
                lambda state: F.struct(
                    state["at"].alias("at"), F.concat(lists["lists"], F.array(state["found"])).alias("lists")
                ),
            )

        no_lists = F.array().cast(f"array<{SPANS}>")
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(MATCHES_A_LIST))
        start = F.struct(F.lit(0).alias("at"), no_lists.alias("lists"))
        return F.aggregate(firsts, start, next_list, lambda lists: F.flatten(lists["lists"]))

    return F.when(text.rlike(pattern), evaluated_once(pieces, list_spans)).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All candidates of a text, by start and then kind."""
    return F.array_sort(
        F.concat(
            spans_of(text, "assign", ASSIGNED, group=2, least=12),
            spans_of(text, "access", ACCESS_KEY, group=0, least=18),
            spans_of(text, "hex", HEX, group=0, least=16),
            spans_of(text, "vendor", VENDOR, group=0, least=20),
        )
    )


def scan_secrets(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
    copied_from_owners: int = 3,
    copied_from_repositories: int = 10,
) -> DataFrame:
    """Per row, the id and `found`: kind, start, end, value's hash, owners, repositories, live.

    `live` is true for values that a single owner holds, in however many repositories,
    and for those held by fewer than `copied_from_owners` owners in fewer than
    `copied_from_repositories` repositories together. A
    repository is told apart by its owner and name; null names count as one
    name. A null text counts as empty and gets an empty list; repeated rows are
    kept and don't count twice as holders; other columns are left out.
    """
    rows = stored(
        df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
            secret_spans(filled(F.col(text_column))).alias("spans"),
        ),
        "secret-candidates",
    )
    held = rows.select("row", "repository", "owner", F.explode("spans").alias("span")).select(
        "row", "repository", "owner", "span", F.sha2(F.col("span.value"), 256).alias("value_hash")
    )
    holders = (
        held.groupBy("value_hash", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner")
        .agg(F.count("one").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    few = (F.col("owners") < copied_from_owners) & (F.col("repositories") < copied_from_repositories)
    live = (F.col("owners") == 1) | few
    found = (
        held.join(holders, "value_hash")
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "span.start",
                        "span.rank",
                        "span.end",
                        "span.kind",
                        "value_hash",
                        "owners",
                        "repositories",
                        live.alias("live"),
                    )
                )
            ).alias("found")
        )
    )
    none = F.array().cast(found.schema["found"].dataType)
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_column), F.coalesce("found", none).alias("found")
    )


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, span digests, and how many look live or copied."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    counts = [count_kind("found", kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(base), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("found", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
