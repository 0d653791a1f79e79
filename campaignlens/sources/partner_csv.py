"""Partner CSV drops arrive as raw lines (one row per physical line).  This module
splits them into fields with a JVM regular expression, binds fields to the ad
columns by the header's names, types them, and quarantines lines whose field
count does not match their header.

Fields are comma-separated; a field that starts with a double quote runs to the
closing quote, and a doubled quote inside it stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.config import AD_COLUMNS, AD_COLUMN_NAMES, MISSING_TOKENS
from campaignlens.functions.lineage import cut_lineage
from campaignlens.operators.bronze import price
from campaignlens.plans import storage as S

# One field after a separator: an optional quoted part (with "" escapes), then a run of non-commas.
# The quantifiers never give back what they took, so a long field needs no deep stack.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = r',((?:"(?:[^"]++|"")*+")?[^,]*+)'
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHOLE = r'^-?[0-9]+(\.0+)?\z'


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of every file below ``folder``: ``file_name`` (path below the folder), ``line_no``
    from 1, and ``line``.  Only a line feed ends a line.

    Large files are read in several blocks.  The lines are stored with their block first; the lines of
    the blocks before give each block its first number.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    # Ids rise within a block, since one task reads it from start to end.
    read = cut_lineage(text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
    ))
    blocks = read.groupBy("path", "block").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("path", "block", "first_id", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    # Paths are URIs: undo their escapes (a plus sign is none) and drop the file system and the folder.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return read.join(starts, ["path", "block"]).select(
        F.substring(below, F.lit(len(S.absolute_path(spark, folder)) + 2), F.length(below)).alias("file_name"),
        (F.col("before") + F.col("id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """CSV fields of a line as an array of raw field texts (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove the quotes around a quoted field and undouble those inside; text after the closing
    quote is kept, and a quote that is never closed is ordinary text."""
    whole = rf"(?s)^{_QUOTED}(.*)$"
    body = F.replace(F.regexp_extract(field, whole, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"') & field.rlike(whole), F.concat(body, F.regexp_extract(field, whole, 2))).otherwise(field)


def headers(lines: DataFrame) -> DataFrame:
    """Header of each file: line 1 without trailing CR and leading byte-order mark."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name",
        clean_line(F.col("line")).alias("_raw_header"),
    )
    return first.select(
        "file_name",
        F.col("_raw_header").startswith("\ufeff").alias("has_bom"),
        F.regexp_replace("_raw_header", "^\ufeff", "").alias("header"),
    )


def csv_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare each header with the expected 14 ad columns: missing, extra, reordered, BOM."""
    expected = F.array(*[F.lit(c) for c in AD_COLUMN_NAMES])
    h = headers(lines).withColumn("_names", F.split("header", ",", -1))
    present_in_order = F.filter(F.col("_names"), lambda x: F.array_contains(expected, x))
    expected_present = F.filter(expected, lambda x: F.array_contains(F.col("_names"), x))
    return h.select(
        "file_name",
        F.size("_names").cast("long").alias("header_fields"),
        F.filter(expected, lambda x: ~F.array_contains(F.col("_names"), x)).alias("missing"),
        F.filter(F.col("_names"), lambda x: ~F.array_contains(expected, x)).alias("extra"),
        (present_in_order != expected_present).alias("reordered"),
        "has_bom",
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1, not blank) with their fields and their file's header fields."""
    head = headers(lines).select("file_name", F.transform(split_fields(F.col("header")), unquote).alias("_names"))
    data = (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", clean_line(F.col("line")))
        .where(F.col("_text") != "")
        .withColumn("_fields", F.transform(split_fields(F.col("_text")), unquote))
    )
    return data.join(head, "file_name")


def _typed(name: str, kind: str) -> Column:
    idx = F.array_position(F.col("_names"), F.lit(name))
    raw = F.when(idx > 0, F.element_at(F.col("_fields"), idx.cast("int")))
    value = F.when(~raw.isin(*MISSING_TOKENS), raw)
    if kind == "bigint":
        whole = F.regexp_extract(value, r"^(-?[0-9]+)", 1).try_cast("bigint")
        return F.when(value.rlike(_WHOLE), whole).alias(name)
    if kind == "double":
        return F.when(value.rlike(_DOUBLE), value.try_cast("double")).alias(name)
    return value.alias(name)


def parse_partner_lines(lines: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Typed ad rows of well-formed data lines, keyed by (file_name, line_no).

    Columns are bound by header name; a column the header lacks is null.  With
    ``keep_extra`` all fields that are bound to no ad column are kept in ``extra_fields``, an array of
    names and values in header order; names may be empty or repeat.
    """
    rows = _with_fields(lines).where(F.size("_fields") == F.size("_names"))
    cols = [F.col("file_name"), F.col("line_no")] + [_typed(n, k) for n, k in AD_COLUMNS]
    if keep_extra:
        known = F.array(*[F.lit(c) for c in AD_COLUMN_NAMES])
        pairs = F.arrays_zip(F.col("_names").alias("name"), F.col("_fields").alias("value"))
        bound = lambda p, i: F.array_contains(known, p["name"]) & (F.array_position(F.col("_names"), p["name"]) == i + 1)
        cols.append(F.filter(pairs, lambda p, i: ~bound(p, i)).alias("extra_fields"))
    return rows.select(*cols)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Per file and column: name, filled and missing fields, and the narrowest of bigint, double and string that
    fits every field.  Each task counts what fits its own lines; the counts alone are shuffled."""
    value = F.when(~F.col("value").isin(*MISSING_TOKENS), F.col("value"))
    whole = value.rlike(_WHOLE) & F.regexp_extract(value, r"^(-?[0-9]+)", 1).try_cast("bigint").isNotNull()
    fields = _with_fields(lines).where(F.size("_fields") == F.size("_names")).select("file_name", F.posexplode("_fields").alias("_at", "value"))
    counted = fields.groupBy("file_name", "_at").agg(
        F.count(value).alias("filled"), F.count_if(value.isNull()).alias("nulls"),
        F.count_if(whole).alias("_whole"), F.count_if(value.rlike(_DOUBLE)).alias("_numbers"),
    )
    columns = headers(lines).select("file_name", F.posexplode(F.transform(split_fields(F.col("header")), unquote)).alias("_at", "column_name"))
    known = columns.join(counted, ["file_name", "_at"], "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("filled", "nulls")})
    return known.select(
        "file_name", (F.col("_at") + 1).cast("long").alias("position"), "column_name", "filled", "nulls",
        F.when(F.col("filled") == 0, None).when(F.col("_whole") == F.col("filled"), "bigint")
        .when(F.col("_numbers") == F.col("filled"), "double").otherwise("string").alias("inferred_type"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's, with the original text."""
    return (
        _with_fields(lines)
        .where(F.size("_fields") != F.size("_names"))
        .select(
            "file_name",
            "line_no",
            F.size("_names").cast("long").alias("expected_fields"),
            F.size("_fields").cast("long").alias("found_fields"),
            "line",
        )
    )


def land_partner_drops(lines: DataFrame, root: str, stamp: str, rates: DataFrame | None = None) -> dict[str, str]:
    """Land parsed partner rows (with their extra columns) and the quarantined lines, with a
    reason, as two stamped snapshots beside each other.  With a rate card the rows are priced and
    land in bronze.  A snapshot that the stamp has already is kept."""
    parsed, layer = parse_partner_lines(lines, keep_extra=True), "landing_parsed"
    if rates is not None:
        parsed, layer = price(parsed, rates), "bronze"
    quarantined = malformed_lines(lines).withColumn(
        "reason",
        F.format_string("expected %d fields, found %d", F.col("expected_fields"), F.col("found_fields")),
    )
    land = lambda rows, name: S.finished_snapshot(lines.sparkSession, root, layer, name, stamp) or S.write_snapshot(rows, root, layer, name, stamp)
    return {"parsed": land(parsed, "partner_rows"), "quarantine": land(quarantined, "partner_quarantine")}
