"""Landing files: comma-separated applicant files as they arrive.

Files are read line by line, large ones in several splits, and every line is
numbered within its file, classified and typed with built-in expressions:

* line 1 is the header (a leading byte-order mark is ignored),
* a trailing carriage return is dropped and empty lines are skipped,
* fields split on commas outside double quotes; a doubled quote inside quotes
  is one quote; text is kept untrimmed and an empty field is null,
* a line is malformed when a quote is unbalanced, it does not have exactly
  the schema's number of fields, or a non-empty field does not fit its type.

Typing is strict: integers are an optional minus and digits, decimals use a
dot, booleans are true or false in any case.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from admitflow.operators.layout import computed_columns
from admitflow.presets import BRONZE_COLUMNS
from admitflow.workspace import written

# Commas followed by an even number of quotes up to the end of the line are
# outside quotes (valid once the line's quote count is known to be even).
# The possessive quantifiers never go back, so long lines need no deep recursion.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "int": r"\A-?[0-9]+\z",
    "double": r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z",
    "boolean": r"\A(?i)(true|false)\z",
}


def landing_text(reader: DataFrameReader | DataStreamReader, paths: str | list[str]) -> DataFrame:
    """Lines of text files with the file and the split each comes from.

    Works for batch and stream readers. Large files are read in several splits.
    """
    meta = "_metadata."
    return (
        reader.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .load(paths)
        .select(
            F.col(meta + "file_path").alias("source_file"),
            F.col(meta + "file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            F.col(meta + "file_size").alias("file_size"),
            F.col(meta + "file_block_start").alias("block_start"),
            F.col("value").alias("line"),
        )
    )


def numbered_lines(text: DataFrame, root: str) -> DataFrame:
    """Give the lines of `landing_text` their number within their file.

    A first pass counts the lines of each split; a line's number is its place within the
    split plus the lines of the file's earlier splits. Both passes read the same files in
    the same splits, so places agree. Columns: file_name (path relative to `root`),
    source_file (full path), landed_at, line_no (1-based) and line (as stored, carriage
    return included). A line feed at the end of a file is followed by an empty line.
    """
    placed = text.withColumn("_place", F.monotonically_increasing_id())
    splits = placed.groupBy("source_file", "block_start").agg(
        F.min("_place").alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.max("landed_at").alias("landed_at"),
        F.max("file_size").alias("file_size"),
    )
    earlier = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    splits = written(splits.withColumn("_shift", before - F.col("_first") + 1), "landing-splits")
    lines = placed.join(splits.select("source_file", "block_start", "_shift"), ["source_file", "block_start"]).select(
        "source_file", "landed_at", (F.col("_place") + F.col("_shift")).alias("line_no"), "line"
    )
    files = splits.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        (F.sum("_lines") + 1).alias("line_no"),
        (F.max("file_size") - F.sum("_bytes")).alias("_unread"),
    )
    # Readers drop a byte-order mark, which has three bytes.
    closed = files.filter(F.col("_unread").isin(0, 3)).select("source_file", "landed_at", "line_no", F.lit("").alias("line"))
    # Spark gives paths percent-encoded; a plain "+" stands for itself in them.
    decoded = F.url_decode(F.replace(F.col("source_file"), F.lit("+"), F.lit("%2B")))
    return lines.unionByName(closed).select(
        relative_name(decoded, root).alias("file_name"),
        decoded.alias("source_file"),
        "landed_at",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
    )


def relative_name(path: Column, root: str) -> Column:
    """A file's path below `root`; the whole path for files elsewhere."""
    prefix = re.sub(r"^file:(//)?", "", root.rstrip("/") + "/")
    plain = F.regexp_replace(path, r"^file:(//)?", "")
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)


def read_landing_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """One row per physical line of every file under `root`, or of the files `paths` only.

    See `numbered_lines` for the columns.
    """
    if paths is None:
        return numbered_lines(landing_text(spark.read, root), root)
    # In a path, these characters would stand for other names.
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    return numbered_lines(landing_text(spark.read, exact), root)


def landing_file_list(spark: SparkSession, root: str) -> DataFrame:
    """Every file under `root` (path, file_name, landed_at), without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select("path", relative_name(F.col("path"), root).alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"))


def _unquote(field: Column) -> Column:
    """Field value: outer quotes removed and doubled quotes undone; empty is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.greatest(F.length(field) - 2, F.lit(0)))
    # A field quoted only in part: "" is a literal quote, other quotes go.
    partly = F.replace(
        F.replace(F.replace(field, F.lit('""'), F.lit("\u0000")), F.lit('"'), F.lit("")),
        F.lit("\u0000"),
        F.lit('"'),
    )
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(partly)
    return F.when(field == "", F.lit(None).cast("string")).otherwise(value)


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, fits) for one raw field under strict typing."""
    if kind == "string":
        return value, F.lit(True)
    if kind == "boolean":
        converted = F.lower(value).try_cast("boolean")
    else:
        converted = value.try_cast(kind)
    fits = value.isNull() | (value.rlike(_TYPE_PATTERNS[kind]) & converted.isNotNull())
    return converted, F.coalesce(fits, F.lit(False))


def parse_landing_lines(
    lines: DataFrame, columns: tuple[tuple[str, str], ...] = BRONZE_COLUMNS
) -> DataFrame:
    """Classify and type every landing line.

    Keeps the input columns and adds `kind` ('header', 'blank', 'good' or
    'malformed'), `reason` ('quote', 'field_count' or 'type' for malformed
    lines), `bad_column` (first column failing its type) and the typed
    schema columns (meaningful only for good lines). `line` loses one
    trailing carriage return.
    """
    n = len(columns)
    keep = [c for c in lines.columns if c != "line"]
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    split = (
        lines.select(*keep, line.alias("line"))
        .select(*keep, "line", (F.pmod(quotes, F.lit(2)) == 0).alias("_balanced"))
        .withColumn(
        "_raw",
        F.when(
            F.col("_balanced"),
                F.when(
                    F.col("line").contains('"'),
                    F.transform(F.split(F.col("line"), _SPLIT_OUTSIDE_QUOTES, -1), _unquote),
                ).otherwise(
                    F.transform(
                        F.split(F.col("line"), ",", -1),
                        lambda f: F.when(f != "", f),
                    )
                ),
            ),
        )
    )

    split = computed_columns(split)

    typed, fits = [], []
    for i, (name, kind) in enumerate(columns):
        value, ok = _typed(F.get(F.col("_raw"), i), kind)
        typed.append(value.alias(name))
        fits.append(ok)
    names = F.array(*[F.lit(name) for name, _ in columns])
    checked = computed_columns(
        split.select(
            *keep,
            "line",
            "_balanced",
            F.size("_raw").alias("_fields"),
            F.array_position(F.array(*fits), False).alias("_bad"),
            *typed,
        )
    )

    is_header = F.col("line_no") == 1
    is_blank = (~is_header) & (F.col("line") == "")
    reason = (
        F.when(is_header | is_blank, F.lit(None).cast("string"))
        .when(~F.col("_balanced"), F.lit("quote"))
        .when(F.col("_fields") != n, F.lit("field_count"))
        .when(F.col("_bad") > 0, F.lit("type"))
    )
    kind = (
        F.when(is_header, F.lit("header"))
        .when(is_blank, F.lit("blank"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("malformed"))
    )
    bad_column = F.when(reason == "type", F.element_at(names, F.col("_bad").cast("int")))
    return checked.select(
        *keep,
        "line",
        kind.alias("kind"),
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        *[name for name, _ in columns],
    )


def good_rows(parsed: DataFrame, origin: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Well-formed data lines with their origin and the typed schema columns."""
    names = [name for name, _ in BRONZE_COLUMNS]
    return parsed.filter(F.col("kind") == "good").select(*origin, *names)


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Malformed data lines with their text, reason and first bad column."""
    return parsed.filter(F.col("kind") == "malformed").select(
        "file_name", "line_no", "line", "reason", "bad_column"
    )


def file_manifest(parsed: DataFrame, resent_suffix: str = "_reenvio.csv") -> DataFrame:
    """Per file: arrival time and counts of header, blank, good and malformed lines."""
    return parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "good").alias("good_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
    ).withColumn("resent", F.col("file_name").endswith(resent_suffix))


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Read landing files as the bronze loader does: header row, inferred types."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", ",")
        .option("recursiveFileLookup", True)
        .csv(root)
    )
