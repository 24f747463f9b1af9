"""Drop lines that repeat an earlier line of the corpus, exactly or nearly.

Two lines match when their sets of five-word shingles have a Jaccard similarity
of 0.8 or more. Of matching lines the earliest stays: the one in the document
with the smallest identifier, then the one further up. This is a set-similarity
join with the usual filters:

* Matching sets share one of their first tokens (a fifth of them, plus one) in
  any common order. In a first pass over all lines the order is that of the
  hashes, which needs no statistics; most lines are settled there, as none of
  their first tokens occurs in another line of about the same size.
* The others are ordered by rarity, which leaves the tokens of shared phrases to
  the end, and paired where first tokens meet and sizes and positions allow a
  match. The overlap of a pair is then counted in full.

Equal lines are merged before they are compared, so a line with very many copies
counts once. Large groups of near copies are not paired off in full: every line
first meets the earliest line that it shares a first token with, and only lines
that don't match theirs are held against all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.scratch import briefly_stored, shuffles_deleted, stored
from larder.llm.text import WORD, lower_ascii, whole_rows, words

SHINGLE_WORDS = 5


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        carry: list[str] | None = None) -> DataFrame:
    """One row per input row: ``doc`` (a struct of the ``carry`` columns, by
    default all but the text), ``n_lines``, ``n_removed`` and ``text``, what is
    left of the text.

    Words are lower-cased (A to Z) first. A line of fewer than five words is one
    shingle. Lines without a word stay. A null text stays null and has no lines;
    a null identifier comes before all others. Rows that repeat both identifier
    and text are one document and keep the same lines. Lines and shingles are
    compared by hashes.
    """
    carry = carry or [c for c in docs.columns if c != text_col]
    lines = F.split(text_col, "\n")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), lines.alias("lines"))
    with shuffles_deleted(docs.sparkSession), briefly_stored(_first_places(rows), "first_lines") as firsts:
        later = _later_matches(rows, firsts)
        # Written before the texts are read, so that Spark knows whether it has to move them.
        kept = stored(_by_document(firsts.select("key", "place").join(later, "key", "left_anti"), "kept"), "kept_lines")

    texts = docs.select(whole_rows(carry), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        lines.alias("lines"))
    blank = F.filter(F.transform("lines", lambda text, at: F.when(~text.rlike(WORD), at)), lambda at: at.isNotNull())
    marked = (texts.join(kept, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
              .withColumn("kept", F.sort_array(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank))))
    count = lambda name: F.coalesce(F.array_size(name), F.lit(0)).cast("long")
    return marked.select(
        "doc", count("lines").alias("n_lines"), (count("lines") - count("kept")).alias("n_removed"),
        F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias("text"))


def _first_places(rows: DataFrame) -> DataFrame:
    """``key``, ``place``, ``size`` and ``tokens`` of every distinct line that has a word.

    ``place`` is where the line stands first, ``size`` the number of its tokens, and
    ``tokens`` are the first of them by hash.
    Copies of a line are merged in each task before anything moves.
    """
    lines = (rows.select("id", "version", F.posexplode("lines").alias("at", "line")).where(F.col("line").rlike(WORD))
             .withColumn("line", lower_ascii(F.col("line"))))
    hashed = _tokens(lines.withColumns({"key": F.xxhash64("line"), "check": F.hash("line")})).withColumn(
        "size", F.size("tokens"))
    return (hashed.select("key", "check", F.struct("id", "version", "at").alias("place"),
                          F.struct("size", F.slice("tokens", F.lit(1), _n_first("size")).alias("tokens")).alias("set"))
            .groupBy("key", "check").agg(F.min("place").alias("place"), F.first("set").alias("set"))
            .select(F.xxhash64("key", "check").alias("key"), "place", "set.*"))


def _by_document(lines: DataFrame, name: str) -> DataFrame:
    """``of``, ``of_version`` and ``name``: the numbers of each document's lines among ``lines``."""
    return lines.groupBy(F.col("place.id").alias("of"), F.col("place.version").alias("of_version")).agg(
        F.sort_array(F.collect_list("place.at")).alias(name))


def _later_matches(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """``key`` of the lines of ``firsts`` that match an earlier one. ``rows`` hold their texts."""
    meeting = stored(_meeting(firsts).distinct(), "meeting_lines")
    wanted = stored(_by_document(firsts.select("key", "place").join(meeting, "key", "left_semi"), "wanted"), "wanted_lines")
    found = rows.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))).select(
        "id", "version", F.inline(F.transform("wanted", lambda at: F.struct(at.alias("at"), F.get("lines", at).alias("line")))))
    found = found.withColumn("line", lower_ascii(F.col("line")))
    # A line that is found more than once comes from repeated rows, and counts as one.
    sets = _tokens(found.withColumn("key", F.xxhash64(F.xxhash64("line"), F.hash("line")))).select(
        "key", F.struct("id", "version", "at").alias("place"), F.size("tokens").alias("size"), "tokens").dropDuplicates(["key"])
    with briefly_stored(sets, "line_sets") as sets, briefly_stored(_rarest_tokens(sets), "line_index") as index:
        return stored(_matches(index, sets), "later_lines")


def _rarest_tokens(sets: DataFrame) -> DataFrame:
    """``key``, ``place``, ``size``, ``position`` and ``token`` of every set's first tokens by rarity that others share.

    Tokens of a single set come first. They are counted, but not moved again.
    """
    common = (sets.select("key", F.explode("tokens").alias("token"))
              .withColumn("n", F.count("*").over(Window.partitionBy("token"))).where("n > 1")
              .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("common")))
    single = F.col("size") - F.size("common")
    return (common.join(sets.select("key", "place", "size"), "key").withColumn("single", single)
            .withColumn("left", _n_first("size") - F.col("single")).where("left > 0")
            .select("key", "place", "size", "single", F.posexplode(F.slice("common", F.lit(1), F.col("left"))).alias("at", "entry"))
            .select("key", "place", "size", (F.col("single") + F.col("at")).alias("position"), "entry.token"))


def _matches(index: DataFrame, sets: DataFrame) -> DataFrame:
    """``key`` of the lines that match an earlier one, among those whose first tokens are in ``index``."""
    earliest = index.groupBy("token").agg(F.min(F.struct("place", "key")).alias("other"))
    nearest = index.join(earliest, "token").groupBy("key").agg(F.min("other").alias("other"))
    settled = stored(_matching(nearest.select("key", F.col("other.key").alias("other")).where("key != other"), sets),
                     "line_matches")

    earlier = index.select("token", *[F.col(c).alias(f"other_{c}") for c in ("key", "place", "size", "position")])
    # What two sets can share at most: this token and what follows it in the shorter rest.
    most = F.least(F.col("size") - F.col("position"), F.col("other_size") - F.col("other_position"))
    pairs = (index.join(settled, "key", "left_anti").join(earlier, "token")
             .where((F.col("other_place") < F.col("place")) & _enough(most, F.col("size"), F.col("other_size")))
             .select("key", F.col("other_key").alias("other")).distinct())
    return settled.union(_matching(pairs, sets)).distinct()


def _meeting(firsts: DataFrame) -> DataFrame:
    """``key`` of the lines that share a first token with another line whose size allows a match."""
    by_size = Window.partitionBy("token").orderBy("size")
    size, smaller, larger = F.col("size"), F.lag("size").over(by_size), F.lead("size").over(by_size)
    # If any line of the group is close enough in size, so is the next smaller or the next larger one.
    return (firsts.select("key", "size", F.explode("tokens").alias("token"))
            .withColumn("met", _enough(smaller, smaller, size) | _enough(size, size, larger)).where("met").select("key"))


def _matching(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``key`` of the lines whose set matches that of an ``other`` line."""
    others = sets.select(F.col("key").alias("other"), F.col("tokens").alias("other_tokens"))
    shared = F.size(F.array_intersect("tokens", "other_tokens"))
    return (pairs.join(sets.select("key", "tokens"), "key").join(others, "other")
            .where(_enough(shared, F.size("tokens"), F.size("other_tokens"))).select("key").distinct())


def _enough(shared: Column, size: Column, other: Column) -> Column:
    """Whether ``shared`` common elements make a Jaccard similarity of 0.8."""
    return 9 * shared >= 4 * (size + other)


def _n_first(size: str) -> Column:
    """How many first tokens two matching sets need to have one in common."""
    return F.floor(F.col(size) / 5).cast("int") + 1


def _tokens(lines: DataFrame) -> DataFrame:
    """``lines`` with ``tokens``, the hashes of a line's distinct shingles in order, in place of the text."""
    # Words are hashed first, so that the shingles that share one don't each read it.
    split = lines.withColumn("words", F.transform(words(F.col("line")), lambda word: F.xxhash64(word))).drop("line")
    shingles = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(SHINGLE_WORDS)]))
    return split.withColumn("tokens", F.sort_array(F.array_distinct(
        F.when(F.size("words") >= SHINGLE_WORDS, shingles).otherwise(F.array(F.xxhash64("words")))))).drop("words")
