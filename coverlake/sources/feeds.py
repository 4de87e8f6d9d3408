"""Raw CSV feeds delivered as whole file bodies, parsed with column expressions.

Each file is one row holding its text. Lines come from splitting the body at
newlines (``posexplode`` keeps the physical line number), fields from
splitting a line at commas outside double quotes. Everything is a built-in
expression, so parsing runs in generated JVM code, and all per-file results
come from aggregates keyed by ``file_id``. The header travels with every line
(it is parsed from the same row before the explode), so no line ever has to
be joined back to its header.

CSV rules: lines end with ``\\n`` (the last may not), fields may be quoted with
``"`` and a doubled ``""`` inside quotes is a quote; a line whose fields are
all empty is blank and ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.dates import ISO_DAY, strip_ws
from coverlake.functions.text import normalize_name
from coverlake.sources.tables import FEED_COLUMNS

# A comma followed by an even number of quotes up to the end of the line lies outside quotes.
# The possessive groups never backtrack, so a line may hold any number of quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
INTEGER_TEXT = r"^[+-]?\d+$"
REAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
MONEY_TEXT = r"^[+-]?\d+(\.\d{1,2})?$"


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted. Lines without a quote are split at every comma, in one pass."""
    return F.when(line.contains('"'), F.transform(F.split(line, FIELD_SEPARATOR, -1), unquote)).otherwise(F.split(line, ",", -1))


def parsed_files(files: DataFrame) -> DataFrame:
    """One row per file: ``header``, its normalised ``names``, and ``lines``, an array of the non-blank data lines.

    A line has ``line_no``, ``raw_line`` and ``fields``. Each file stays one row,
    so whether it may be loaded is decided in place. ``explode`` of a one-element
    array stores what it holds: otherwise Spark would put the parsing into every
    later use of its columns, and so parse the whole file again for each line.
    """
    lines = F.transform(F.split("body", "\n", -1), lambda line, at: F.struct(
        (at + 1).cast("bigint").alias("line_no"), line.alias("raw_line"), split_fields(line).alias("fields")))
    split = files.select("file_id", "source", F.explode(F.array(lines)).alias("all"))
    data = F.filter("all", lambda x: (x["line_no"] > 1) & F.exists(x["fields"], lambda f: f != F.lit("")))
    header = F.element_at("all", 1)["fields"]
    heads = split.select("file_id", "source", header.alias("header"), F.explode(F.array(data)).alias("lines"))
    return heads.select("file_id", "source", "header", F.transform("header", normalize_name).alias("names"), "lines")


def spread(files: DataFrame, part_chars: int = 64 << 20) -> DataFrame:
    """The same files over all cores. File texts compress so well that a stored table of them is read by a few tasks."""
    total = files.agg(F.sum(F.length("body"))).first()[0] or 0
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, total // part_chars), "file_id")


def rejection() -> Column:
    """The first reason why a file of :func:`parsed_files` may not be loaded, or NULL."""
    return (F.when(F.size(F.array_distinct("names")) < F.size("names"), "duplicate column")
            .when(F.coalesce(F.col("names") != expected_columns()[F.col("source")], F.lit(True)), "unexpected columns")
            .when(F.size("lines") == 0, "no data rows")
            .when(F.exists("lines", lambda x: F.size(x["fields"]) != F.size("header")), "ragged row"))


def feed_lines(files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per physical line: ``file_id, source, line_no, raw_line, fields, n_fields, blank`` plus the header.

    ``header`` is the list of raw header names and ``names`` their normalised forms.
    """
    header = split_fields(F.substring_index(F.col("body"), "\n", 1))
    with_header = files.select("file_id", "source", *extra, header.alias("header"),
                               F.posexplode(F.split(F.col("body"), "\n", -1)).alias("_pos", "raw_line"))
    # The empty text after a final newline is a blank line, which every consumer ignores.
    lines = with_header
    fields = split_fields(F.col("raw_line"))
    return lines.select(
        "file_id", "source", *extra, (F.col("_pos") + 1).cast("bigint").alias("line_no"), "raw_line",
        "header", F.transform("header", normalize_name).alias("names"), fields.alias("fields"),
        F.size(fields).alias("n_fields"),
        F.forall(fields, lambda x: x == F.lit("")).alias("blank"))


def expected_columns() -> Column:
    """Map from source to its expected column list."""
    return F.create_map(*[x for src, cols in FEED_COLUMNS.items()
                          for x in (F.lit(src), F.array(*[F.lit(c) for c in cols]))])


def audit(files: DataFrame) -> DataFrame:
    """Per file: 'loaded', or 'rejected' with the first failing reason, and the count of data rows."""
    judged = parsed_files(files).select("file_id", "source", rejection().alias("reason"), F.size("lines").cast("bigint").alias("data_rows"))
    return judged.select("file_id", "source", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"),
                         "reason", "data_rows")


def loadable_lines(files: DataFrame, source: str) -> DataFrame:
    """Non-blank data lines of the loaded files of one source, with fields named by the expected columns."""
    loaded = parsed_files(files.filter(F.col("source") == source)).filter(rejection().isNull())
    lines = loaded.select("file_id", F.explode("lines").alias("line"))
    return lines.select("file_id", "line.line_no", *[
        F.nullif(F.col("line.fields")[i], F.lit("")).alias(c) for i, c in enumerate(FEED_COLUMNS[source])])


def typed_claims(files: DataFrame) -> DataFrame:
    t = loadable_lines(files, "claims")
    return t.select(
        "file_id", "line_no",
        F.when(F.col("claim_id").rlike(INTEGER_TEXT), F.col("claim_id").try_cast("bigint")).alias("claim_id"),
        "company_ein",
        _iso_day("service_date"),
        F.when(F.col("amount").rlike(MONEY_TEXT), F.col("amount").try_cast("decimal(18,2)")).alias("amount"),
        "claim_type")


def typed_plans(files: DataFrame) -> DataFrame:
    t = loadable_lines(files, "plans")
    return t.select("file_id", "line_no", "company_ein", "plan_type", "carrier_name",
                    _iso_day("start_date"), _iso_day("end_date"))


def _iso_day(c: str) -> Column:
    return F.when(F.col(c).rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd")).alias(c)


def typed_employees(files: DataFrame) -> DataFrame:
    t = loadable_lines(files, "employees")
    return t.select(
        "file_id", "line_no",
        F.when(F.col("person_id").rlike(INTEGER_TEXT), F.col("person_id").try_cast("bigint")).alias("person_id"),
        "full_name", "title", "email", "company_ein", "start_date", "notes")


def quarantined(files: DataFrame) -> DataFrame:
    """Non-blank data lines whose field count differs from their header's, from every file."""
    lines = parsed_files(files).select("file_id", F.size("header").alias("expected_fields"), F.explode("lines").alias("line"))
    return lines.filter(F.size("line.fields") != F.col("expected_fields")).select(
        "file_id", "line.line_no", "line.raw_line", "expected_fields", F.size("line.fields").alias("found_fields"))


def header_names(files: DataFrame) -> DataFrame:
    """Every header field with its position, raw name, safe name and whether another field shares the name."""
    header = split_fields(F.substring_index(F.col("body"), "\n", 1))
    fields = files.select("file_id", F.posexplode(header).alias("_pos", "raw_name"))
    named = fields.select("file_id", (F.col("_pos") + 1).cast("int").alias("position"), "raw_name",
                          normalize_name(F.col("raw_name")).alias("name"))
    dupes = named.groupBy("file_id", "name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(dupes, ["file_id", "name"]).select(
        "file_id", "position", "raw_name", "name", (F.col("_n") > 1).alias("collides"))


def infer_types(files: DataFrame) -> DataFrame:
    """Integer, real or text for each expected column of each source, from all loaded values."""
    frames = []
    for source, cols in FEED_COLUMNS.items():
        t = loadable_lines(files, source)
        stacked = t.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), strip_ws(F.col(c)).alias("v")) for c in cols])).alias("_c"))
        frames.append(stacked.select(F.lit(source).alias("source"), "_c.column_name", "_c.v"))
    values = frames[0]
    for f in frames[1:]:
        values = values.unionByName(f)
    values = values.filter(F.col("v").isNotNull() & (F.col("v") != ""))
    is_int = F.col("v").rlike(INTEGER_TEXT) & F.col("v").try_cast("bigint").isNotNull()
    is_real = F.col("v").rlike(REAL_TEXT)
    per_col = values.groupBy("source", "column_name").agg(
        F.count(F.lit(1)).alias("non_blank"),
        F.min(is_int.cast("int")).alias("_int"), F.min(is_real.cast("int")).alias("_real"))
    spark = files.sparkSession
    wanted = spark.createDataFrame([(s, c) for s, cols in FEED_COLUMNS.items() for c in cols],
                                   "source string, column_name string")
    out = wanted.join(per_col, ["source", "column_name"], "left")
    kind = (F.when(F.coalesce(F.col("non_blank"), F.lit(0)) == 0, "text")
            .when(F.col("_int") == 1, "integer").when(F.col("_real") == 1, "real").otherwise("text"))
    return out.select("source", "column_name", kind.alias("inferred_type"),
                      F.coalesce(F.col("non_blank"), F.lit(0)).cast("bigint").alias("non_blank"))
