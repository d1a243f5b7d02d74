"""Host-level quality rules.

Every document is measured against a few plain rules.  Failures are counted
per host, each host's failure rate is shrunk towards the corpus rate with a
beta prior fitted to the hosts themselves, and hosts whose shrunk rate is too
high lose all their documents.  A host with three documents therefore needs
much more than three failures' worth of evidence, while a large host is judged
on its own record.

Everything is DataFrame work: one pass over the texts, one aggregate per host
(combined before the shuffle, so a host with a third of all documents is no
hot spot) and one join with the rejected hosts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.native import let, split_words, total
from cropcast.session import materialize

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found at least twice in the text."""
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda at, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - at, F.lit(WINDOW))).cast("long")))

    def of_repeats(ordered: Column) -> Column:
        same = lambda one, other: F.coalesce(one["h"] == other["h"], F.lit(False))
        repeats = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j - 1)) | same(x, F.get(ordered, j + 1)))
        return let(F.sort_array(F.transform(repeats, lambda x: x["i"])), covered)

    def counted(hashes: Column) -> Column:
        keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(keyed), of_repeats))

    return F.coalesce(let(windows, counted), F.lit(0).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one struct column ``measured`` with the counts that the rules use."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: _length_without(x, WHITE_SPACE) > 0)

    def counts(words: Column, filled: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _length_without(body, WHITE_SPACE).cast("long").alias("word_chars"),
            (F.length(body) - _length_without(body, SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(filled) - F.size(F.array_distinct(filled))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(filled).cast("long").alias("n_lines"))

    return docs.withColumn("measured", let(split_words(body), lambda w: let(lines, lambda x: counts(w, x))))


def host_rates(failures: DataFrame) -> DataFrame:
    """Shrink each host's failure rate: ``host, n, failed`` in, ``failure_rate`` added.

    The beta prior's mean is the corpus rate; its strength follows from how
    much the hosts' own rates differ beyond chance (a method-of-moments fit of
    the beta-binomial).  Hosts that differ no more than chance all get the
    corpus rate; with one host there is nothing to shrink towards but itself.
    """
    n, failed = F.sum("n"), F.sum("failed")
    sums = failures.select(F.struct(
        n.cast("double").alias("n"), (failed / n).alias("mean"), F.count("*").cast("double").alias("hosts"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"),
        (F.sum(F.col("failed") * F.col("failed") / F.col("n")) - failed * failed / n).alias("between")))

    def strength(s: Column) -> Column:
        chance = s["mean"] * (1 - s["mean"])
        room = chance * (s["n"] - s["n_squares"] / s["n"] - (s["hosts"] - 1))
        rho = F.coalesce(F.try_divide(s["between"] - chance * (s["hosts"] - 1), room), F.lit(0.0))
        return 1 / F.least(F.greatest(rho, F.lit(1e-6)), F.lit(0.999)) - 1

    return failures.withColumn("prior", sums.scalar()).withColumn("prior_strength", strength(F.col("prior"))).select(
        "host", "n", "failed",
        ((F.col("failed") + F.col("prior_strength") * F.col("prior")["mean"]) / (F.col("n") + F.col("prior_strength")))
        .alias("failure_rate"))


def apply_host_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source", *,
                     min_words: int = 20, max_repeat: float = 0.3, max_symbols: float = 0.1,
                     max_dup_lines: float = 0.3, word_length: tuple[float, float] = (2.0, 15.0),
                     max_host_rate: float = 0.5) -> DataFrame:
    """Judge every document by its own rules and by its host's record.

    Returns one row per input row: ``key``, the counts of :func:`measure`,
    ``base_failed`` (too short or too repetitive), ``rule_failed`` (any rule,
    those two included), ``host_failure_rate`` for rejected hosts, else null,
    and ``kept``.

    Null and empty texts have no words and fail.  Rows without a host are
    counted together as one host.  Repeated rows count once each.  Other
    columns are ignored, whatever their names; an empty table gives no rows.
    """
    m, percent = F.col("measured"), lambda share: round(100 * share)
    base = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > percent(max_repeat) * m["n_words"])
    own = (base | (m["n_symbols"] > max_symbols * m["n_words"]) | (m["n_dup_lines"] > max_dup_lines * m["n_lines"])
           | ~F.try_divide(m["word_chars"], m["n_words"]).between(*word_length))
    judged = materialize(
        measure(docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text")))
        .select("key", "host", "measured.*", base.alias("base_failed"), own.alias("rule_failed")), "quality-rules")
    rates = host_rates(judged.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("rule_failed").alias("failed")))
    rejected = rates.filter(F.col("failure_rate") > max_host_rate).select(
        F.col("host").alias("bad_host"), F.col("failure_rate").alias("host_failure_rate"))
    return judged.join(rejected, F.col("host").eqNullSafe(F.col("bad_host")), "left").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("rule_failed") & F.col("host_failure_rate").isNull()).alias("kept"),
        "rule_failed", "host_failure_rate")
