"""Which sources of a corpus differ from the rest of their language, and by which words.

Terms are counted once, per language and source. How far a source is from another
one, or from its whole language, is the sum over terms of ``(p - q)**2 / (p + q)``,
where p and q are smoothed shares of the words, in billionths.

The terms that set a source apart are ranked by cells: what a term adds depends
only on its two counts, so terms with equal counts share a cell that is evaluated
once. Cells are ranked with the number of their terms, those of equal value
together, until ten terms are reached; only these cells are looked up again and
their terms sorted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.scratch import stored

MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
# Byte by byte: A to Z become lower case, other ASCII except a to z becomes a gap, all letters beyond ASCII stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Counts that a task holds before it hands them on.
_HELD = 500_000


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks the other sources of the language by their distance from
    this one, part ``term`` the ``top`` terms that the source uses more than its
    language. Only terms in at least ``min_docs`` documents of the language count.
    Ranks start at 1, larger values first, equal ones by the item's UTF-8 bytes.

    Null texts, languages and sources count as empty strings. A source without a
    term still takes part; where a language has no term left, its distances are 0.
    Repeated rows count as often as they occur. An empty table gives no rows. The
    result has a row for each two sources of a language, and a task that compares
    them holds eight bytes for each.
    """
    counts = stored(_kept_terms(docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in (
        (text_col, "text"), (lang_col, "lang"), (source_col, "source"))]), min_docs), "source_terms")
    of_lang = Window.partitionBy("lang")
    groups = stored(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("led"))
        .select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"),
                F.sum("led").over(of_lang).alias("n_terms")), "source_groups")
    terms = counts.where("term != X''")
    return _pairs(terms, groups).unionByName(_terms(terms, groups, top))


def _kept_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences of every kept term by language and source.

    ``lang_n`` are those in the whole language, and ``leads`` marks one row of
    every term. A row with an empty term stands for each source.
    """
    counted = texts.mapInArrow(_count, "lang string, source string, term binary, n long, docs long")
    own = Window.partitionBy("lang", "term")
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumns({"lang_n": F.sum("n").over(own), "lang_docs": F.sum("docs").over(own),
                          "leads": (F.min("source").over(own) == F.col("source")) & (F.col("term") != F.lit(b""))})
            .where((F.col("lang_docs") >= min_docs) | (F.col("term") == F.lit(b""))).drop("docs", "lang_docs"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts,
                                      strict=True):
            terms = text.as_py().translate(_LETTERS).split()
            found[lang, source].update(terms)
            docs[lang, source].update({b"", *terms})
        if sum(map(len, docs.values())) > _HELD:
            yield from _counted(found, docs)
            found.clear()
            docs.clear()
    yield from _counted(found, docs)


def _counted(found: dict, docs: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), own in docs.items():
        n = found[lang, source]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(own)), pa.array([source] * len(own)), pa.array(own, pa.binary()),
             pa.array([n[term] for term in own], pa.int64()), pa.array(own.values(), pa.int64())],
            ["lang", "source", "term", "n", "docs"])


def _terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language, by what they add to the distance."""
    cell = ["lang", "source", "n", "lang_n"]
    p, q = _share("n", "total"), _share("lang_n", "lang_total")
    cells = (terms.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups, ["lang", "source"])
             .select(*cell, "terms", p.alias("p"), q.alias("q")).where("p > q")
             .select(*cell, "terms", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    cells = stored(cells, "term_cells")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    before = F.sum("terms").over(ranked.rowsBetween(Window.unboundedPreceding, -1))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
              .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= top)
              .withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < top)
              .select("lang", "source", "value"))
    chosen = cells.join(values, ["lang", "source", "value"]).select(*cell, "value")
    return (terms.join(chosen, cell)
            .withColumn("rank", F.row_number().over(ranked.orderBy(F.desc("value"), "term"))).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value",
                    "rank"))


def _share(count: str, total: str) -> Column:
    """Smoothed share of ``count`` in billionths, exact for any count."""
    return F.expr(f"1 + cast({UNIT} as decimal(10, 0)) * ({count} + 2) div ({total} + 2 * n_terms)")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance between every two sources of a language."""
    sources = defaultdict(list)
    for row in groups.orderBy("lang", "source").toLocalIterator():
        sources[row["lang"]].append((row["source"], row["total"] + 2 * row["n_terms"]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            rows = batch.column("counts").to_pylist()
            for lang in set(langs):
                place = {source: at for at, (source, _) in enumerate(sources[lang])}
                sums.setdefault(lang, np.zeros((len(place), len(place)), dtype=np.int64))
                own = np.flatnonzero(langs == lang)
                for start in range(0, len(own), _rows_at_once(len(place))):
                    some = [rows[i] for i in own[start:start + _rows_at_once(len(place))]]
                    counts = np.zeros((len(place), len(some)), dtype=np.int64)
                    for at, row in enumerate(some):
                        for entry in row:
                            counts[place[entry["source"]], at] = entry["n"]
                    sums[lang] += distances(counts, [size for _, size in sources[lang]])
        for lang, own in sums.items():
            names = [source for source, _ in sources[lang]]
            for source, values in zip(names, own, strict=True):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names), pa.array(values)],
                    ["lang", "source", "item", "value"])

    by_term = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"))
    sums = (by_term.select("lang", "counts").mapInArrow(add_up, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
            .join(sums, ["lang", "source", "item"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
            .withColumn("rank", F.row_number().over(ranked)))


def _rows_at_once(n_sources: int) -> int:
    return max(1, 4_000_000 // n_sources)


def distances(counts: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Distance between every two rows of ``counts``, which hold a source's count of each term."""
    if len(counts) and counts.max(initial=0) > 2**62 // UNIT:
        counts = counts.astype(object)
    shares = np.stack([1 + UNIT * (own + 2) // size for own, size in zip(counts, sizes, strict=True)]).astype(np.int64)
    return np.stack([((shares - own) ** 2 // (shares + own)).sum(axis=1) for own in shares])
