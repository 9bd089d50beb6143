"""Quality rules judged for documents and for whole hosts.

Each text is measured by built-in functions.  Rule failures are summed by host,
each host's failure rate is shrunk towards the corpus by a beta prior fitted to
all hosts, and hosts that fail too often take their documents with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.session import materialise

#: Words in a window whose repetition counts, and the shortest text that passes.
WINDOW = 8
LEAST_WORDS = 20
#: A host is dropped when more than this share of its documents is expected to fail.
WORST_RATE = 0.5

_BLANKS = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of `WINDOW` words that occur twice or more."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        until = F.transform(
            starts,
            lambda x, i: F.when(i == F.size(starts) - 1, WINDOW).otherwise(
                F.least(F.lit(WINDOW), F.get(starts, i + 1) - x)
            ),
        )
        return F.aggregate(until, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            def same(i: Column, x: Column) -> Column:
                return F.coalesce(F.get(pairs, i)["h"] == x["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(pairs, lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["i"]))

        return F.when(
            F.size(F.array_distinct(found)) < F.size(found), _let(_let(ordered, repeated), covered)
        ).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(_let(hashes, windows), count)).otherwise(0)


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    n_dup_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """host, n_docs, n_failed, rate: the failure rate of each host under a shared beta prior.

    The prior's mean is the corpus rate and its strength follows from how far host
    rates differ beyond chance, so a host with few documents stays near the corpus.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed")
    )
    share = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.sum("n_docs").alias("n"),
        F.sum("n_failed").alias("failed"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("n_docs") * share * share).alias("squares"),
    ).first()
    if not total["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total["failed"] / total["n"]
    chance = mean * (1 - mean)
    # Variance of host rates around the mean, less what drawing n documents adds by itself.
    spread = total["squares"] / total["n"] - mean * mean - chance * total["hosts"] / total["n"]
    strength = min(max(chance / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    worst_rate: float = WORST_RATE,
) -> DataFrame:
    """id, the measures, base_failed, host_rate and kept: one row per input row.

    A text fails by itself with fewer than 20 words or with over 30% of its words
    in repeated windows.  Others are kept unless their host's rate is over
    `worst_rate`.  Rows without a host form one host.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = materialise(
        docs.select(F.col(id_col), F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
        .select(id_col, F.xxhash64(F.col("host").isNull(), "host").alias("host"), "m.*")
        .withColumn("base_failed", failed)
    )
    verdicts = host_rates(measured).select("host", F.col("rate").alias("host_rate"))
    return (
        measured.join(verdicts, "host")
        .drop("host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= worst_rate))
    )
