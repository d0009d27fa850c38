"""Quality rules for texts, compiled from a table of thresholds into one Spark projection.

Measures are ratios of length, symbols, stop words and lines. A rule keeps a text whose measure
lies between its two bounds. Everything is built from Spark functions on arrays of the text
itself: no shuffle, no Python on the executors.

Null and empty texts have no words, so every count is 0 and the length rule drops them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
RUN_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "as", "on", "be",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "en", "dans", "pour", "par",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "eine", "auf",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "es", "al",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text whose `measure` lies in [least, most]; None leaves a side open.

    Ratios of a few words say little, so a rule may start to hold at `from_words` words.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def condition(self) -> Column:
        low = F.lit(True) if self.least is None else F.col(self.measure) >= self.least
        high = F.lit(True) if self.most is None else F.col(self.measure) <= self.most
        return (F.col("n_words") < self.from_words) | (low & high)


RULES = (
    Rule("n_words", least=LEAST_WORDS),
    Rule("mean_word_chars", least=1.5, most=25.0, from_words=20),
    Rule("symbol_ratio", most=0.05, from_words=20),
    Rule("stop_word_ratio", least=0.02, from_words=100),
    Rule("repeated_line_ratio", most=0.5),
    Rule("repeated_word_ratio", most=MOST_REPEATED_PERCENT / 100),
)


def words(text: Column) -> Column:
    """Runs of anything but space and the controls 9 to 13."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != "")


def run_codes(codes: Column, n: Column, run: int = RUN_WORDS) -> Column:
    """A 64-bit hash of each run of `run` consecutive words, given a hash of each of `n` words."""
    return F.when(n >= run, F.transform(F.sequence(F.lit(0), n - run), lambda i: F.xxhash64(
        *(F.get(codes, i + k) for k in range(run))))).otherwise(F.array().cast("array<bigint>"))


def _covered(places: Column, run: int) -> Column:
    """Words under runs that start at the ascending `places`."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-run).alias("last"))
    return F.aggregate(places, start, lambda s, p: F.struct(
        (s["words"] + F.least(F.lit(run), p - s["last"])).alias("words"), p.alias("last")),
        lambda s: s["words"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules refer to; input columns of those names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, " \t\r\x0b\x0c", "")) > 0)
    n = F.col("n_words")
    # Sorting (hash, place) puts equal runs side by side: the work grows with the length of the
    # text and not with its square.
    pairs = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(F.transform("_pairs", lambda p, i: F.when(
        (p["h"] == F.get(F.col("_pairs"), i - 1)["h"]) | (p["h"] == F.get(F.col("_pairs"), i + 1)["h"]),
        p["i"])), lambda i: i.isNotNull())
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumns({"n_words": F.size("_words"), "_lines": lines,
                      "_codes": F.transform("_words", lambda w: F.xxhash64(w))})
        .withColumn("_runs", run_codes(F.col("_codes"), n))
        .withColumn("_pairs", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), pairs))
        .withColumns({
            "word_chars": F.length(F.translate(body, " \t\n\r\x0b\x0c", "")),
            "n_symbols": F.length(body) - F.length(F.translate(body, SYMBOLS, "")),
            "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
            "n_lines": F.size("_lines"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_repeat_words": F.when(F.col("_pairs").isNull(), 0).otherwise(
                _covered(F.sort_array(repeated), RUN_WORDS))})
        .withColumns({
            "mean_word_chars": share(F.col("word_chars"), n),
            "symbol_ratio": share(F.col("n_symbols"), F.col("word_chars")),
            "stop_word_ratio": share(F.col("n_stop_words"), n),
            "repeated_line_ratio": share(F.col("n_dup_lines"), F.col("n_lines")),
            "repeated_word_ratio": share(F.col("n_repeat_words"), n)})
        .drop("_words", "_lines", "_codes", "_runs", "_pairs"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One condition for a whole table of rules."""
    return reduce(lambda a, b: a & b, (r.condition() for r in rules), F.lit(True))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add all measures and `kept`, whether the text passes every rule."""
    return measure(docs, text).withColumn("kept", passes(rules))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    base_failed = (F.col("n_words") < LEAST_WORDS) | \
                  (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return apply_rules(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"),
        "mean_word_chars", "symbol_ratio", "stop_word_ratio", "repeated_line_ratio")
