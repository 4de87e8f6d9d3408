"""Line-first cleaning: judge every line, drop bad lines, then reject texts that lose too much.

Everything is an expression over one row, so the job is a single scan without
a shuffle, whatever the size of the corpus or the share of any one source.

Odd rows: a NULL or blank text has no words, so all counts are 0 and it is
rejected. Repeated rows are judged each on its own. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.tables import let, run_hashes, words_of

WINDOW = 5

# Phrases that mark a line as site furniture rather than text.
BOILERPLATE = (
    "all rights reserved", "use cookies", "uses cookies", "accept all cookies", "cookie policy", "cookie settings", "privacy policy",
    "terms of use", "terms of service", "subscribe to", "our newsletter", "sign up for", "click here", "enable javascript",
    "read more", "share this", "log in to", "lorem ipsum",
)


# What a failing line must contain; texts without any of it skip the line rules.
SUSPECT = r"[#*$%&|<>{}\[\]=~^_\\!»›•]"
SHOUTING = r"\p{Lu}\P{Ll}{20}"


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a regular-expression class the text holds."""
    return F.size(F.split(text, characters)) - 1


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text."""
    def covered(run: Column) -> Column:
        # Equal runs are neighbours after sorting, which costs n log n for any number of repeats.
        order = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(o: Column) -> Column:
            twin = F.filter(F.transform(o, lambda x, j: F.when(
                (F.get(o, j - 1)["h"] == x["h"]) | (F.get(o, j + 1)["h"] == x["h"]), x["i"])), lambda p: p.isNotNull())
            return F.sort_array(twin)

        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            let(order, positions), start,
            lambda acc, p: F.struct(p.alias("last"),
                                    (acc["total"] + F.least(F.lit(window), p - acc["last"])).alias("total")),
            lambda acc: acc["total"])

    return let(run_hashes(words, window), lambda r: F.when(
        F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose.

    Fails on punctuation (over 4 % symbol characters, or an exclamation mark
    for every 12 characters), navigation (two or more separators, or shouting:
    more than 20 characters without lower case, most letters being capitals)
    and boilerplate phrases that make up most of the line.
    """
    size = F.length(line)
    punctuation = (count_of(line, r"[#*$%&|<>{}\[\]=~^_\\]") * 25 > size) | (count_of(line, "!") * 12 > size)
    shouting = line.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}{20,}$") & (2 * count_of(line, r"\p{Lu}") > count_of(line, r"\p{L}"))
    navigation = (count_of(line, "[|»›•]") >= 2) | shouting
    lower = F.lower(line)
    phrases = F.aggregate(F.array(*[F.lit(p) for p in BOILERPLATE]), F.lit(0),
                          lambda total, p: total + F.when(F.contains(lower, p), F.length(p)).otherwise(0))
    boilerplate = (size < 200) & (2 * phrases > size)
    return ~(punctuation | navigation | boilerplate)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines, joined by line ends."""
    furniture = let(F.lower(text), lambda lower: F.exists(
        F.array(*[F.lit(p) for p in BOILERPLATE]), lambda phrase: F.contains(lower, phrase)))
    suspect = text.rlike(SUSPECT) | text.rlike(SHOUTING) | furniture
    return F.when(suspect, F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n")).otherwise(text)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 10,
          max_repeat_percent: int = 20, max_loss_percent: int = 50) -> DataFrame:
    """Counts, the cleaned text and the verdict of every row.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated five-word runs. ``kept``:
    not failed, and the failing lines hold at most ``max_loss_percent`` percent
    of the characters.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias(id_column), text.alias("text"), words_of(F.col(text_column)).alias("words"))
    counted = rows.select(
        id_column, "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(F.col("text"), "[#*$%&|<>]").cast("long").alias("n_symbols"),
        let(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        clean_lines(F.col("text")).alias("clean_text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost = F.length("text") - F.length("clean_text")
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * lost <= max_loss_percent * F.length("text"))).drop("text")
