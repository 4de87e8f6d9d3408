"""File connectors: CSV files and JSON lookup files read from a path.

CSV files are read by Spark's own CSV source, so a file may be of any size and
its quoted values may hold line breaks. A first pass over the lines finds the
headers, and whether any value spans lines: only then must a file be read by
one task instead of in splits. A short or long row refuses the file instead of
being padded or cut, and duplicate headers are caught after normalisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverlake.sources import feeds
from coverlake.sources.releases import ReleasedTables


class MalformedFile(ValueError):
    """A CSV file with a duplicate header name or a row whose field count differs from the header's."""


def _bodies(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.xxhash64(F.col("_metadata.file_path")).alias("file_id"), F.lit("csv").alias("source"),
                      F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def _typed(col: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.col(col)
    if isinstance(dtype, T.DateType):
        return F.when(F.col(col).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col(col), "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(F.col(col))
    return F.col(col).try_cast(dtype)


def _check_headers(spark: SparkSession, path: str, expected: list[str] | None) -> tuple[list[str], bool]:
    """The normalised column names that all files share, and whether a quoted value spans lines.

    Raises :class:`MalformedFile` if the files differ, repeat a name, have other
    columns than ``expected`` or hold no rows.
    """
    # Lines of one split are numbered in order, and the header opens the first split of its file.
    number = F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id())
    lines = spark.read.text(path).select("value", "_metadata.file_path", number.alias("number"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("file_path").agg(
        F.min_by("value", "number").alias("header"), F.max(quotes % 2).alias("odd"), F.count(F.when(F.col("value").rlike('[^,"]'), 1)).alias("filled"))
    names = F.transform(feeds.split_fields(F.col("header")), feeds.normalize_name)
    heads = files.groupBy(names.alias("names")).agg(F.max("odd").alias("odd"), F.min("filled").alias("filled")).limit(2).collect()
    if not heads:
        raise MalformedFile(f"{path}: no rows")
    found = heads[0]["names"]
    if len(heads) > 1 or len(set(found)) < len(found) or found != (expected or found):
        raise MalformedFile(f"{path}: columns {[h['names'] for h in heads]} where {expected or 'one set of distinct names'} is expected")
    if heads[0]["filled"] < 2:
        raise MalformedFile(f"{path}: a file has a header but no rows")
    return found, heads[0]["odd"] == 1


def csv_cells(spark: SparkSession, path: str, names: list[str], spans_lines: bool) -> DataFrame:
    """The non-blank rows as text, with ``_malformed``: the record of a row with too few or too many fields."""
    columns = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "_malformed"]])
    rows = spark.read.schema(columns).csv(path, header=True, escape='"', multiLine=spans_lines, columnNameOfCorruptRecord="_malformed")
    return rows.filter(F.coalesce(*[F.nullif(F.col(f"`{n}`"), F.lit("")) for n in names], "_malformed").isNotNull())


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, on_malformed: str = "fail",
             null_tokens: Sequence[str] = ()) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Read CSV files with a header row into typed columns.

    Header names are normalised (runs of characters other than letters,
    digits and '_' become '_'). With ``schema``, normalised names must equal
    its field names in order; without it, every column is typed integer, real
    or text from all of its values. Empty fields and ``null_tokens`` are NULL.
    ``on_malformed='fail'`` raises :class:`MalformedFile` for a duplicate name
    or a ragged row, a file without rows or one with other columns before
    returning anything; ``'quarantine'`` returns ``(rows, bad_lines)``, where
    the lines of files with other columns than the first count as bad. To give
    line numbers it takes each file as one text and each line as one row.
    """
    nulls = ["", *null_tokens]
    if on_malformed == "fail":
        names, spans_lines = _check_headers(spark, path, schema.fieldNames() if schema else None)
        rows = csv_cells(spark, path, names, spans_lines)
        if not rows.filter(F.col("_malformed").isNotNull()).isEmpty():
            raise MalformedFile(f"{path}: ragged rows")
        cells, bad = rows.select(*[F.when(~F.col(f"`{n}`").isin(*nulls), F.col(f"`{n}`")).alias(n) for n in names]), None
    else:
        cells, bad = _split_lines(spark, path, nulls)
    schema = schema or infer_schema(cells)
    rows = cells.select(*[_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])
    return rows if bad is None else (rows, bad)


def _split_lines(spark: SparkSession, path: str, nulls: list[str]) -> tuple[DataFrame, DataFrame]:
    """The cells of well-formed lines, and the other lines with their numbers."""
    lines = feeds.feed_lines(_bodies(spark, path), extra=("file_name",))
    data = lines.filter((F.col("line_no") > 1) & ~F.col("blank"))
    first = lines.filter(F.col("line_no") == 1).agg(F.min_by("names", "file_name").alias("names")).first()
    if first["names"] is None:
        raise MalformedFile(f"{path}: no files")
    fits = (F.col("n_fields") == F.size("header")) & (F.col("names") == F.array(*[F.lit(n) for n in first["names"]]))
    bad = data.filter(~fits).select("file_name", "line_no", "raw_line", F.size("header").alias("expected_fields"),
                                    F.col("n_fields").alias("found_fields"))
    return data.filter(fits).select(*[F.when(~F.col("fields")[i].isin(*nulls), F.col("fields")[i]).alias(n)
                                      for i, n in enumerate(first["names"])]), bad


def load_csv(spark: SparkSession, path: str, schema: T.StructType, tables: ReleasedTables, name: str) -> DataFrame:
    """Load CSV files into the stored table ``name`` without losing or changing a value.

    Text comes back exactly, except that an empty one is NULL. The files are
    parsed once, into a new version of the table. It is published only if every
    row has all its fields and every value fits its type; otherwise
    :class:`MalformedFile` is raised and the previous version stays.
    """
    names, spans_lines = _check_headers(spark, path, schema.fieldNames())
    cells = csv_cells(spark, path, names, spans_lines)
    typed = cells.select("_malformed", *[F.struct(F.nullif(F.col(f.name), F.lit("")).alias("text"), _typed(f.name, f.dataType).alias("value"))
                                         .alias(f.name) for f in schema.fields])
    unfit = F.lit(False)
    for f in schema.fields:
        unfit = unfit | (F.col(f"{f.name}.text").isNotNull() & F.col(f"{f.name}.value").isNull())
    seen = Observation()
    checked = typed.observe(seen, F.count("_malformed").alias("ragged"), F.count(F.when(unfit, 1)).alias("unfit"))
    staged = tables.stage(name, checked.select(*[F.nullif(F.col(f"{f.name}.value"), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                                                 else F.col(f"{f.name}.value").alias(f.name) for f in schema.fields]))
    if seen.get["ragged"] or seen.get["unfit"]:
        raise MalformedFile(f"{path}: {seen.get['ragged']} rows with too few or too many fields, {seen.get['unfit']} with a value of another type")
    tables.publish({name: staged})
    return tables.read(name)


def infer_schema(cells: DataFrame) -> T.StructType:
    """Integer (bigint), real (double) or text for each string column, from all non-blank trimmed values."""
    aggs = []
    for c in cells.columns:
        v = feeds.strip_ws(F.col(c))
        present = v.isNotNull() & (v != "")
        aggs += [F.count(F.when(present, 1)).alias(f"n_{c}"),
                 F.count(F.when(present & ~(v.rlike(feeds.INTEGER_TEXT) & v.try_cast("bigint").isNotNull()), 1))
                 .alias(f"i_{c}"),
                 F.count(F.when(present & ~v.rlike(feeds.REAL_TEXT), 1)).alias(f"r_{c}")]
    row = cells.agg(*aggs).first()
    fields = []
    for c in cells.columns:
        if row[f"n_{c}"] and row[f"i_{c}"] == 0:
            fields.append(T.StructField(c, T.LongType()))
        elif row[f"n_{c}"] and row[f"r_{c}"] == 0:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def read_json_lookup(spark: SparkSession, path: str, key: str = "domain", value: str = "company_ein") -> DataFrame:
    """A JSON object file (``{"key": "value", ...}``) as a two-column lookup table."""
    text = spark.read.text(path, wholetext=True)
    pairs = F.explode(F.from_json(F.col("value"), "map<string,string>"))
    return text.select(pairs.alias(key, value))


def read_json_record(spark: SparkSession, path: str, field: str | None = None,
                     schema: T.StructType | None = None) -> DataFrame:
    """Records of a multi-line JSON file, optionally the fields of one nested record ``field``."""
    reader = spark.read.option("multiLine", True)
    if schema is not None and field is None:
        reader = reader.schema(schema)
    df = reader.json(path)
    return df.select(f"{field}.*") if field else df
