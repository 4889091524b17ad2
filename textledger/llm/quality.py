"""Quality rules on documents, judged together with the host that published them.

Each text gets exact counts (words, symbols, repeated lines, words in repeated
passages). Base rules reject a document outright. Stricter rules alone reject
nothing: they count as failures of the host. A host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the corpus, so that a
few documents don't condemn a host, and on hosts above ``HOST_LIMIT`` a document
that fails a strict rule goes too. Clean documents stay wherever they come from.

Everything is built-in expressions. A text is worked on within its row, and only
counts are grouped by host, after a partial sum in each task.

A null text has no words. A null host is a host of its own. All columns of the
input can be carried along under ``row``, whatever their names. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textledger.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Words in repeated three-word windows, per 100 words.
MAX_REPEATED, STRICT_REPEATED = 50, 25
#: Symbols per 100 words, and repeated lines per 100 lines.
STRICT_SYMBOLS, STRICT_LINES = 10, 30
#: The shrunk failure rate above which a host's documents must pass the strict rules too.
HOST_LIMIT = 0.5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash within one text. Sorting brings equal ones together.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, words[i + 1], words[i + 2]).alias("h"), i.alias("i")),
    )

    def covered(by_hash: Column) -> Column:
        def again(item: Column, at: Column) -> Column:
            beside = lambda j: F.coalesce(F.get(by_hash, j)["h"] == item["h"], F.lit(False))
            return beside(at - 1) | beside(at + 1)

        repeated = F.filter(by_hash, again)
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return _let(F.sort_array(windows), covered)


def text_counts(text: Column) -> Column:
    """A struct of the counts of one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            _words_in_repeats(words).cast("long").alias("n_repeat_words"),
        ),
    )


def judge_documents(documents: DataFrame, *, text: str, host: str, carry: Column) -> DataFrame:
    """``row`` (whatever ``carry`` names), the counts, ``base_failed`` and ``kept`` for every document."""
    counted = documents.select(carry.alias("row"), F.col(host).alias("host"), text_counts(F.col(text)).alias("c"))
    n_words, repeated = F.col("c.n_words"), 100 * F.col("c.n_repeat_words")
    base = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
    dup_lines = F.col("c.lines.all") - F.col("c.lines.distinct")
    strict = (
        base
        | (repeated > STRICT_REPEATED * n_words)
        | (100 * F.col("c.n_symbols") > STRICT_SYMBOLS * n_words)
        | (100 * dup_lines > STRICT_LINES * F.col("c.lines.all"))
    )
    judged = counted.select(
        "row",
        "host",
        *[f"c.{c}" for c in ("n_words", "word_chars", "n_symbols")],
        dup_lines.cast("long").alias("n_dup_lines"),
        "c.n_repeat_words",
        base.alias("base_failed"),
        strict.alias("strict_failed"),
    )
    judged = stored(judged, "quality-counts")

    # A stored table tells the planner its size: few hosts are broadcast, many are joined by a shuffle.
    hosts = stored(host_verdicts(judged, "host", "strict_failed"), "hosts")
    hosts = hosts.where("is_strict").withColumnRenamed("host", "strict_host")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("strict_host")), "left").select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~(F.col("strict_failed") & F.coalesce("is_strict", F.lit(False)))).alias("kept"),
    )


def host_verdicts(documents: DataFrame, host: str, failed: str) -> DataFrame:
    """``(host, n, failures, shrunk_rate, is_strict)`` per host.

    The beta prior has the mean and variance of the hosts' rates (each host once). Hosts that all fail alike, or a
    single host, leave nothing to fit: the prior is then worth one document.
    """
    hosts = documents.groupBy(host).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("m"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("v"))
    weight = F.when(F.col("v") > 0, F.greatest(F.col("m") * (1 - F.col("m")) / F.col("v") - 1, F.lit(1.0))).otherwise(1.0)
    # The prior is one row.
    return (
        hosts.crossJoin(F.broadcast(prior))
        .withColumn("shrunk_rate", (F.col("failures") + F.col("m") * weight) / (F.col("n") + weight))
        .select(host, "n", "failures", "shrunk_rate", (F.col("shrunk_rate") > HOST_LIMIT).alias("is_strict"))
    )
