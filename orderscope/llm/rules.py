"""Quality rules: document measures against a table of limits, in one projection.

Everything here is built-in Spark functions on one row at a time, so the rules
run inside the scan of the documents: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderscope.llm.documents import let

WHITE_SPACE = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on was as with be by this are at or from "
    "le la les de des du et en un une que qui dans pour par sur au aux est "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine "
    "el los las y del se por con una su para es al lo como"
).split()


@dataclass(frozen=True)
class Limit:
    """A measure must lie in [low, high]; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# Limits of the measures that `measures_of` computes.
LIMITS = (
    Limit("n_words", 50, None),
    Limit("repeated_word_ratio", None, 0.5),
    Limit("mean_word_length", 2, 14),
    Limit("symbol_ratio", None, 0.1),
    Limit("stop_word_ratio", 0.05, None),
    Limit("duplicate_line_ratio", None, 0.5),
)
BASE_MEASURES = ("n_words", "repeated_word_ratio")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_window_words(words: Column, width: int) -> Column:
    """Words that lie in a window of ``width`` words found more than once.

    Windows are hashed, sorted with their positions, and those with an equal
    neighbour kept; each then covers ``width`` words less what the next covers.
    """

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(order: Column) -> Column:
        same = F.filter(
            order,
            lambda w, i: F.coalesce(F.get(order, i - 1)["h"] == w["h"], F.lit(False))
            | F.coalesce(F.get(order, i + 1)["h"] == w["h"], F.lit(False)),
        )
        return let(F.array_sort(F.transform(same, lambda w: w["i"])), covered)

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0)))
        hashed = F.transform(
            starts,
            lambda first, i: F.struct(
                F.xxhash64(first, *(F.get(w, i + k) for k in range(1, width))).alias("h"), i.alias("i")
            ),
        )
        return let(F.sort_array(hashed), repeated)

    return let(words, windows)


def measures_of(text: Column) -> Column:
    """A struct of what the limits look at.

    Counts: n_words, word_chars (code points inside words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in three-word windows that occur more than once),
    n_stop_words, n_lines.  Ratios: repeated_word_ratio, mean_word_length,
    symbol_ratio (per word character), stop_word_ratio, duplicate_line_ratio;
    each 0 where its denominator is.  A null text counts as empty.
    """
    body = F.coalesce(text.cast("string"), F.lit(""))
    blank = F.translate(body, WHITE_SPACE, " " * len(WHITE_SPACE))

    def measures(words: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: F.length(_without(line, WHITE_SPACE)) > 0)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(_without(body, WHITE_SPACE)).cast("long").alias("word_chars"),
            (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.struct(F.size(ls).alias("n"), F.size(F.array_distinct(ls)).alias("d"))).alias("lines"),
            _repeated_window_words(words, 3).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def with_ratios(m: Column) -> Column:
        n, lines = m["n_words"], m["lines"]
        repeated_lines = (lines["n"] - lines["d"]).cast("long")
        return F.struct(
            *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")),
            repeated_lines.alias("n_dup_lines"),
            lines["n"].cast("long").alias("n_lines"),
            ratio(m["n_repeat_words"], n).alias("repeated_word_ratio"),
            ratio(m["word_chars"], n).alias("mean_word_length"),
            ratio(m["n_symbols"], m["word_chars"]).alias("symbol_ratio"),
            ratio(m["n_stop_words"], n).alias("stop_word_ratio"),
            ratio(repeated_lines, lines["n"]).alias("duplicate_line_ratio"),
        )

    words = F.array_remove(F.split(blank, " "), "")
    return let(let(words, measures), with_ratios)


def broken_limits(measures: Column, limits: tuple[Limit, ...] = LIMITS) -> Column:
    """The measures that break their limit, from the table of limits, as an array."""
    checks = []
    for limit in limits:
        value = measures[limit.measure]
        fine = F.lit(True)
        if limit.low is not None:
            fine = fine & (value >= F.lit(limit.low))
        if limit.high is not None:
            fine = fine & (value <= F.lit(limit.high))
        checks.append(F.when(~fine, F.lit(limit.measure)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, text: str = "text", limits: tuple[Limit, ...] = LIMITS) -> DataFrame:
    """Adds ``measures`` and ``broken`` (names of the limits that a document
    breaks; empty for a document to keep) to every row.

    Every input row gives one output row.  A null, empty or blank text has no
    words and breaks the word-count limit.  The names ``measures`` and
    ``broken`` replace columns of the input that are called so.
    """
    # One expression for both: a filter on the verdict then measures each text once.
    judged = let(measures_of(docs[text]), lambda m: F.struct(m.alias("measures"), broken_limits(m, limits).alias("broken")))
    others = [docs[c] for c in docs.columns if c not in ("measures", "broken", "judged")]
    return docs.select(*others, judged.alias("judged")).select("*", "judged.*").drop("judged")
