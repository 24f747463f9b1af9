"""Quality rules with a verdict on whole hosts.

Each document is measured and held against a few rules. A host (a web domain, a
feed, a source) is then judged by the share of its documents that fail, shrunk
towards the corpus average: a beta prior, fitted to all hosts, keeps a host with
three unlucky documents from being rejected, while a host with thousands of bad
ones is. The average can only spare a host: one whose own documents mostly pass is
never rejected. Documents of rejected hosts go even where they pass by themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.scratch import stored
from larder.llm.text import GAP, WORD, whole_rows, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOLS_PER_WORD = 1.0
MAX_DUPLICATE_LINE_SHARE = 0.5
MAX_HOST_FAILURE = 0.5
SYMBOLS = "[#*$%&|<>]"


def measure(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Measures of every text: ``doc`` (a struct of the ``carry`` columns, by
    default all), ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a
    word), ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    ``n_repeat_words`` counts the words that lie in a five-word window found
    twice or more in the text. A null text has no words and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = docs.select(whole_rows(carry or docs.columns),
                           F.col(text_col).alias("text"))
    measured = measured.withColumns({
        "words": words(text), "lines": lines,
        "word_chars": F.length(F.regexp_replace(text, GAP, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
    measured = measured.select(
        "doc", "words", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows("words").alias("windows"))
    # Sorting the windows brings repeats together; most texts have none and skip it.
    measured = measured.withColumn(
        "ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("start"))))))
    measured = measured.withColumn("n_repeat_words", F.coalesce(_covered(_repeated("ordered")), F.lit(0)).cast("long"))
    return measured.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))


def _windows(name: str) -> Column:
    at = [lambda i, k=k: F.get(F.col(name), i + k) for k in range(WINDOW)]
    return F.when(F.size(name) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(name) - WINDOW), lambda i: F.concat_ws(" ", *[word(i) for word in at]))
    ).otherwise(F.array().cast("array<string>"))


def _repeated(name: str) -> Column:
    """Start positions, in order, of the windows that equal a neighbour in sorted order."""
    same = lambda w, i: F.coalesce(w["window"] == F.get(F.col(name), i)["window"], F.lit(False))
    return F.sort_array(F.transform(
        F.filter(name, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["start"]))


def _covered(starts: Column) -> Column:
    """Number of words in the union of the windows that begin at ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, start: F.struct((start + WINDOW).alias("end"),
                                     (done["n"] + start + WINDOW - F.greatest(done["end"], start)).alias("n")),
        lambda done: done["n"])


def judge_hosts(measured: DataFrame, host_col: str = "source", max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``n_failed`` and ``failure``, the
    share of failing documents after shrinkage, and ``rejected``, whether both
    this and the host's own share exceed ``max_failure``.

    The prior's mean is the failing share of the corpus; its weight comes from
    how much hosts differ beyond chance. With one host, or hosts that don't
    differ, every host gets the mean. A null host is a host of its own.
    """
    failed = (F.col("base_failed") | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
              | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines")))
    hosts = measured.groupBy(F.col("doc")[host_col].alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if(failed).alias("n_failed"))
    share = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(F.col("n_docs") * share * share).alias("squares")).first()
    n = total["docs"] or 1
    mean = (total["failed"] or 0) / n
    chance = mean * (1 - mean) * total["hosts"] / n  # what the shares would differ by if all hosts were alike
    between = max(0.0, (total["squares"] or 0.0) / n - mean * mean - chance)
    weight = F.col("n_docs") * between
    shrunk = mean + (share - mean) * F.coalesce(F.try_divide(weight, weight + mean * (1 - mean)), F.lit(0.0))
    return hosts.withColumn("failure", shrunk).withColumn(
        "rejected", (F.col("failure") > max_failure) & (share > max_failure))


def apply_host_verdicts(measured: DataFrame, host_col: str = "source",
                        max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """``measured`` with ``kept``: false for failing documents and those of rejected hosts."""
    # Written first: few hosts are rejected as a rule, and then the documents needn't move.
    rejected = stored(judge_hosts(measured, host_col, max_failure).where("rejected").select("host", "rejected"), "rejected")
    return (measured.join(rejected, F.col("doc")[host_col].eqNullSafe(F.col("host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull())
            .drop("host", "rejected"))


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged."""
    measured = stored(measure(docs, text_col), "measured")
    return apply_host_verdicts(measured, host_col).where("kept").select("doc.*")
