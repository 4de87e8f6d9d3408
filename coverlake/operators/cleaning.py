"""Roster repair: blank handling, employer inference from email domains,
title fills, de-duplication, standardisation and notes parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.dates import strip_ws
from coverlake.functions.text import (email_domain, empty_to_null, last_domain, standard_ein, standard_email,
                                      standard_title)
from coverlake.operators.sequence import fill_nulls


def blanks_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty strings become NULL in the given (default: all string) columns."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: empty_to_null(c) for c in cols})


def infer_from_domain(df: DataFrame, lookup: DataFrame, email: str = "email", key: str = "company_ein",
                      domain_out: str | None = None) -> DataFrame:
    """Fill a NULL ``key`` with the lookup entry of the email's domain (exact, case-sensitive match).

    A present key wins even if it disagrees with its domain. The lookup holds
    one row per domain; the join is a plain equi-join that adaptive execution
    turns into a broadcast when the lookup is measured to be small.
    """
    dom = lookup.select(F.col("domain").alias("_dom"), F.col(key).alias("_looked_up"))
    d = df.withColumn("_dom", email_domain(email))
    joined = d.join(dom, "_dom", "left")
    out = joined.withColumn(key, F.coalesce(F.col(key), F.col("_looked_up")))
    if domain_out:
        out = out.withColumnRenamed("_dom", domain_out)
    return out.drop("_dom", "_looked_up")


def ein_with_source(df: DataFrame, lookup: DataFrame, email: str = "email", key: str = "company_ein") -> DataFrame:
    """Adds ``email_domain`` and ``ein_source``; fills a NULL employer from the domain lookup."""
    given = df.withColumn("_given", F.col(key))
    out = infer_from_domain(given, lookup, email, key, domain_out="email_domain")
    src = (F.when(F.col("_given").isNotNull(), "given")
           .when(F.col(key).isNotNull(), "lookup").otherwise("none"))
    return out.withColumn("ein_source", src).drop("_given")


def fill_titles(df: DataFrame, position: str = "row_id", title: str = "title", name: str = "full_name",
                backfill: str = "global", with_source: bool = False) -> DataFrame:
    """Fill NULL titles: first the last earlier title of the same name, then a backward fill.

    ``backfill='global'`` takes the next later title of any row (the batch
    behaviour of the ETL); ``'group'`` only from the same name; ``'none'``
    skips it. Rows without a name are never filled from their name group.
    """
    named = F.col(name).isNotNull()
    d = fill_nulls(df, title, position, keys=[name], out="_earlier", direction="forward")
    d = d.withColumn("_earlier", F.when(named, F.col("_earlier")))
    if backfill == "group":
        d = fill_nulls(d, title, position, keys=[name], out="_later", direction="backward")
        d = d.withColumn("_later", F.when(named, F.col("_later")))
    elif backfill == "global":
        d = d.withColumn("_chain", F.coalesce(F.col(title), F.col("_earlier")))
        d = fill_nulls(d, "_chain", position, out="_later", direction="backward").drop("_chain")
    else:
        d = d.withColumn("_later", F.lit(None).cast("string"))
    filled = F.coalesce(F.col(title), F.col("_earlier"), F.col("_later"))
    if with_source:
        src = (F.when(F.col(title).isNotNull(), "given").when(F.col("_earlier").isNotNull(), "earlier")
               .when(F.col("_later").isNotNull(), "later").otherwise("none"))
        d = d.withColumn("title_source", src)
    return d.withColumn(title, filled).drop("_earlier", "_later")


def first_in_order(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of each group of rows equal in ``columns`` (NULLs equal), keep the first in ``order``.

    One aggregate over the compared columns; partial aggregation before the
    shuffle collapses repeated rows where they are read.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    out = df.groupBy(*columns).agg(packed)
    return out.select(*[F.col("_first").getField(c).alias(c) for c in order], *columns)


def standardize_roster(df: DataFrame) -> DataFrame:
    """Comparable forms of email, employer ID and title, with a flag for reformatted IDs."""
    ein = standard_ein("company_ein")
    reformatted = F.when(F.col("company_ein").isNull(), F.lit(False)).otherwise(
        ~F.coalesce(ein == F.col("company_ein"), F.lit(False)))
    email = standard_email("email")
    return df.select(
        "source_file", "source_line", "person_id",
        email.alias("email"), last_domain(email).alias("email_domain"),
        ein.alias("company_ein"), reformatted.alias("ein_was_reformatted"),
        standard_title("title").alias("title"))


def note_pairs(notes: str = "notes") -> Column:
    """Parse ``key: value; ...`` or ``Key=Value | ...`` text into an array of (key, value) structs.

    Pairs split at ';' and '|', each at its first ':' or '='; keys lower-cased,
    both sides trimmed; pieces without a separator are dropped.
    """
    pieces = F.split(F.col(notes), r"[;|]", -1)
    parsed = F.transform(pieces, lambda p: F.struct(
        F.lower(strip_ws(F.regexp_extract(p, r"(?s)^([^:=]*)[:=]", 1))).alias("k"),
        strip_ws(F.regexp_extract(p, r"(?s)^[^:=]*[:=](.*)$", 1)).alias("v"),
        p.rlike("[:=]").alias("ok")))
    return F.filter(parsed, lambda x: x.getField("ok"))


def note_value(pairs: Column, key: str) -> Column:
    """Value of the first pair with ``key``; NULL when absent."""
    return F.get(F.filter(pairs, lambda x: x.getField("k") == F.lit(key)), 0).getField("v")


def note_key_catalog(df: DataFrame, line_keys: list[str], notes: str = "notes", examples: int = 3) -> DataFrame:
    """One row per notes key: lines and people carrying it, its distinct values and a few examples.

    ``df`` holds one row per line (``line_keys`` plus ``person_id``). A key
    repeated on a line counts once, with its first value, as in
    :func:`notes_fields`; ``repeated_lines`` counts the lines that repeat it.
    ``example_values`` are the ``examples`` least distinct values; the
    row-number filter lets Spark keep only the top rows of each partition
    before the shuffle, so a key with many values does not land whole in one task.
    """
    pairs = df.select(*line_keys, "person_id", F.posexplode(note_pairs(notes)).alias("_pos", "_pair"))
    per_line = pairs.groupBy(*line_keys, "person_id", F.col("_pair.k").alias("key")).agg(
        F.min_by(F.col("_pair.v"), F.col("_pos")).alias("value"), F.count(F.lit(1)).alias("_n"))
    stats = per_line.groupBy("key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("person_id").alias("person_count"),
        F.countDistinct("value").alias("value_count"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_lines"))
    ranked = per_line.select("key", "value").distinct().withColumn(
        "_rank", F.row_number().over(Window.partitionBy("key").orderBy("value")))
    shown = ranked.filter(F.col("_rank") <= examples).groupBy("key").agg(
        F.sort_array(F.collect_list("value")).alias("example_values"))
    return stats.join(shown, "key").select(
        "key", "line_count", "person_count", "value_count", "repeated_lines", "example_values")


def notes_fields(df: DataFrame, notes: str = "notes") -> DataFrame:
    pairs = note_pairs(notes)
    d = df.withColumn("_pairs", pairs)
    ft = F.lower(note_value(F.col("_pairs"), "ft"))
    return d.select(
        "source_file", "source_line", "person_id",
        note_value(F.col("_pairs"), "dept").alias("dept"),
        note_value(F.col("_pairs"), "loc").alias("location"),
        F.when(ft == "yes", True).when(ft == "no", False).alias("full_time"))
