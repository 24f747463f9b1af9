"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. Sets of similar size then differ in at most H
elements, so if all shingles are dealt by hash into more than H segments, some
segment holds the same subset in both. Sets are indexed by the subsets in their
segments:

* Sizes fall into bands, each with its own number of segments. A set is indexed
  in its own band, and as a guest in the one below if partners can lie there.
* A set with more filled segments than H + 1 may skip some. What a segment costs
  is how many sets share its subset, so the dearest are skipped; subsets that
  nobody shares cost nothing. A set whose unshared segments suffice has no
  partner, and drops out before any pair is made. Texts that merely share a
  common passage end here.
* The rare sets with too few filled segments are also indexed by their segments'
  one-deletion neighbourhoods, where a segment may differ in one element, and if
  that can't suffice either, by single shingles.

Candidates are verified on the whole sets. Large groups of near copies are never
paired off in full. The copies with the fewest changes share their subsets with
the most others, and most of a group links to one of them. So rounds of tests
against such a hub join nearly all of it first, one test for each group joined so
far, and only pairs that still lie in different groups are tested one by one. The
rounds look at a few subsets of every set, which like sets mostly have in common.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.components import connected_components
from larder.llm.hashing import mix, shingles
from larder.llm.repeats import repeated_names
from larder.llm.scratch import briefly_stored, stored

SMALLEST = 4  # smaller sets link only with equal ones
BAND_RATIO = 1.5
# Segments of a band, as a share of its smallest set's size.
SEGMENTS_PER_SIZE = 0.43
# Roles of an index entry, in the two lowest bits of a set's key.
HOME, GUEST, LOOSE = 0, 1, 2
NAMES = ("home_names", "guest_names", "loose_names")
# A group stops looking for hubs to link with after so many tests in a row that failed.
PATIENCE = 2
# At so many of its subsets, those with the smallest names, a set looks for hubs.
HUB_NAMES = 8
# A set's sketch holds, for this many classes of elements, whether their number is odd. Two sets differ in at least as
# many elements as their sketches in bits.
SKETCH_WORDS = 16

SKETCH = ", ".join(f"odd{k} long" for k in range(SKETCH_WORDS))
_BANDS = np.ceil(SMALLEST * BAND_RATIO ** np.arange(100)).astype(np.float64)


def set_key(elements: np.ndarray) -> int:
    """A key that equal sets share, with the two lowest bits free."""
    total = mix(np.array([mix(elements ^ np.uint64(0x5BD1E995)).sum() + np.uint64(len(elements))], dtype=np.uint64))
    return int(total.view(np.int64)[0]) & ~3


def _segments(elements: np.ndarray, band: int) -> tuple[np.ndarray, ...]:
    """Filled segments of a set: number, size and sum of hashes; then, for every
    element by segment, its segment's place among those, and its hash."""
    segment = _deal(elements, band)
    order = np.argsort(segment, kind="stable")
    hashed, segment = mix(elements)[order], segment[order]
    first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    sizes = np.diff(first, append=len(segment))
    return segment[first], sizes, np.add.reduceat(hashed, first), np.repeat(np.arange(len(first)), sizes), hashed


def _deal(elements: np.ndarray, band: int) -> np.ndarray:
    """The segment of every element."""
    n = int(np.ceil(SEGMENTS_PER_SIZE * _BANDS[band])) + 3
    return (elements % np.uint64(n)).astype(np.uint16 if n < 1 << 16 else np.int64)


def _name(sums: np.ndarray, numbers: np.ndarray, band: int, kind: int) -> np.ndarray:
    return mix(mix(sums) + numbers.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
               + np.uint64(band * 4 + kind)).view(np.int64)


def roles(size: int) -> list[tuple[int, int, int]]:
    """Where a set of this size is indexed: role, band, and the most elements in which it differs from a partner there."""
    if size < SMALLEST:
        return []
    band = int(np.searchsorted(_BANDS, size, side="right")) - 1
    found = [(HOME, band, (size + size * 5 // 4) // 9)]
    if band and -(-size * 4 // 5) < _BANDS[band]:
        found.append((GUEST, band - 1, int(size + _BANDS[band] - 1) // 9))
    return found


def spare_segments(elements: np.ndarray) -> dict[int, int]:
    """By role, how many of its filled segments a set may skip."""
    return {role: np.count_nonzero(np.bincount(_deal(elements, band))) - most - 1
            for role, band, most in roles(len(elements))}


def index_entries(elements: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Role, and names of the subsets to index."""
    size = len(elements)
    for role, band, most in roles(size):
        numbers, sizes, sums, owner, hashed = _segments(elements, band)
        yield role, _name(sums, numbers, band, 0)
        if len(numbers) <= most:
            shared = sizes[owner] > 1
            names = [_name(sums, numbers, band, 1),
                     _name(sums[owner[shared]] - hashed[shared], numbers[owner[shared]], band, 1)]
            if len(numbers) + (sizes > 1).sum() <= most:
                names.append(_name(hashed, np.zeros(size), band, 2))
            yield LOOSE, np.concatenate(names)


def link_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest identifier that links lead to, the row's
    own included. Texts without words have no shingles and link with nothing;
    null identifiers keep a null component. Repeated rows fall together. Sets
    are compared by 64-bit hashes of their shingles. An identifier may stand on
    different texts; each is compared by itself.
    """
    return _components(docs, id_col, text_col).drop("digest")


def _components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``link_components`` with ``digest``, which tells texts of one identifier apart."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    id_type, lists = texts.schema["id"].dataType.simpleString(), ", ".join(f"{name} array<long>" for name in NAMES)
    with briefly_stored(texts.mapInArrow(
            _describe, f"id {id_type}, digest long, n_shingles long, key long, home int, guest int, {lists}"), "sets") as indexed:
        cells = _cells(indexed)
        sets = stored(indexed.select("id", "digest", "n_shingles", "key"), "keys")
    first = sets.where("key is not null").groupBy("key").agg(F.min("id").alias("first"))

    # Bare identifiers are small beside the texts, which then needn't move.
    wanted = stored(cells.select("key").distinct().join(first, "key").select(F.col("first").alias("id")).distinct()
                    .sort("id"), "wanted")
    members = stored(texts.select("id", "text").join(wanted, "id", "left_semi")
                     .mapInPandas(_elements, f"key long, elements binary, size long, {SKETCH}")
                     .dropDuplicates(["key"]), "elements")
    labels = _link(cells, members)

    groups = first.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "label").select("key", "component_id")
    return sets.join(named, "key", "left").select(
        "id", "digest", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of every text's set, its spare segments, and its index
    entries by role, the latter once for each set that a task meets."""
    seen = set()
    for batch in batches:
        counts, entries = [], [[], [], []]
        for text in batch.column("text").to_pylist():
            elements = shingles(text)
            key, spare = set_key(elements) if len(elements) else None, spare_segments(elements)
            counts.append((len(elements), key, spare.get(HOME), spare.get(GUEST)))
            names = {role: [] for role in (HOME, GUEST, LOOSE)}
            if key not in seen:
                seen.add(key)
                for role, found in index_entries(elements):
                    names[role].append(found)
            for role, found in names.items():
                entries[role].append(np.concatenate(found) if found else np.zeros(0, dtype=np.int64))
        columns = [pa.array(column, kind) for column, kind in
                   zip(zip(*counts, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)]
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, own)]).astype(np.int32), np.concatenate(own))
                 for own in entries]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("digest"), *columns, *lists],
                                         ["id", "digest", "n_shingles", "key", "home", "guest", *NAMES])


def _cells(sets: DataFrame) -> DataFrame:
    """Shared subsets of the sets that may have a partner: ``name``, ``key``,
    ``probe``, whether the set looks for partners there, ``meets``, whether it looks
    for hubs there, and ``central``, with how many sets it shares its subsets on average."""
    by_role = F.explode(F.array(*[F.struct(F.lit(role).cast("long").alias("role"), F.col(name).alias("names"))
                                  for role, name in enumerate(NAMES)])).alias("own")
    entries = sets.select("key", by_role).select(F.explode("own.names").alias("name"),
                                                 F.col("key").bitwiseOR(F.col("own.role")).alias("entry"))
    with briefly_stored(repeated_names(entries), "shared") as shared:
        spare = sets.where("home is not null").groupBy("key").agg(F.first("home").alias("home"),
                                                                  F.first("guest").alias("guest"))
        costs = shared.groupBy("name").agg(F.count("*").alias("cost"))
        own = Window.partitionBy("entry")
        role = F.col("entry").bitwiseAND(3)
        ranked = (shared.join(costs, "name")
                  .withColumns({"place": F.row_number().over(own.orderBy("cost", "name")), "n": F.count("*").over(own),
                                "draw": F.row_number().over(own.orderBy("name")), "central": F.avg("cost").over(own)})
                  .withColumn("key", F.col("entry").bitwiseAND(~3)).join(spare, "key"))
        needed = F.when(role == LOOSE, F.col("n")).otherwise(
            F.col("n") - F.when(role == GUEST, F.col("guest")).otherwise(F.col("home")))
        return stored(ranked.where(needed > 0).select(
            "name", "key", (F.col("place") <= needed).alias("probe"), (F.col("draw") <= HUB_NAMES).alias("meets"), "central"), "cells")


def _elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sets of the texts, with their sketches."""
    for batch in batches:
        sets = [elements for elements in map(shingles, batch["text"]) if len(elements)]
        columns = np.array([sketch(elements) for elements in sets]).reshape(-1, SKETCH_WORDS).T
        yield pd.DataFrame({"key": [set_key(s) for s in sets], "elements": [s.tobytes() for s in sets], "size": [len(s) for s in sets]}
                           | {f"odd{k}": column for k, column in enumerate(columns)})


def sketch(elements: np.ndarray) -> np.ndarray:
    odd = np.bincount((elements >> np.uint64(40)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _link(cells: DataFrame, members: DataFrame) -> DataFrame:
    """``key`` and ``label`` of all sets in ``cells``; linked sets share a label."""
    labels = stored(cells.select("key", F.col("key").alias("label"), F.lit(0).alias("failed")).distinct(), "labels")
    meeting, sketches = stored(cells.where("meets").select("name", "key", "central"), "meeting"), members.drop("elements")
    idle = 0
    for turn in itertools.count():
        pairs = stored(_close(_hub_tests(meeting.join(labels, "key"), turn), sketches), "pairs")
        idle = idle + 1 if pairs.isEmpty() else 0
        if idle == PATIENCE:
            break
        if not idle:
            labels = _merge(labels, stored(_verified(pairs, members), "links"))
    pairs = stored(_open_pairs(cells.join(labels, "key"), sketches), "open_pairs")
    return _merge(labels, stored(_verified(pairs, members), "links"))


def _hub_tests(cells: DataFrame, turn: int) -> DataFrame:
    """A pair for every label that hasn't given up: one of its sets and a hub of another label that shares a subset.

    Hubs are drawn at random, much more often the more central they are; the first turn takes the most central.
    """
    draw = (F.pmod(F.xxhash64("key", F.lit(turn)), F.lit(1 << 20)) + 1) / (1 << 20) if turn else F.lit(0.5)
    weight = F.pow("central", F.lit(4.0))
    ticket = F.struct((F.log(draw) / weight).alias("score"), "key")
    best = cells.groupBy("name", "label").agg(F.max(ticket).alias("hub"), F.min("failed").alias("failed"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("hub")))
    leading = best.withColumn("place", place).where("place <= 2").groupBy("name").agg(
        *[F.max(F.when(F.col("place") == k, F.struct("hub", "label"))).alias(f"hub{k}") for k in (1, 2)]).where("hub2 is not null")
    partner = F.when(F.col("hub1.label") != F.col("label"), F.col("hub1.hub")).otherwise(F.col("hub2.hub"))
    return (best.where(F.col("failed") < PATIENCE).join(leading, "name").withColumn("partner", partner)
            .groupBy("label").agg(F.max(F.struct("partner.score", F.col("hub.key").alias("a"), F.col("partner.key").alias("b")))
                                  .alias("pair")).select("pair.a", "pair.b"))


def _open_pairs(cells: DataFrame, sketches: DataFrame) -> DataFrame:
    """Every pair of sets that share a subset but not a label, once, unless
    their sketches alone show that they differ too much.

    Sets of the label that is most frequent at a subset are found from the
    other side, so a large joined group costs only as much as what is left.
    """
    largest = (cells.groupBy("name", "label").agg(F.count("*").alias("n"))
               .groupBy("name").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count("*").alias("k"))
               .where("k > 1").drop("k"))
    mixed = cells.join(largest, "name").join(sketches, "key")
    a = mixed.where("probe and label != largest").alias("a")
    b = mixed.alias("b")
    pairs = a.join(b, (F.col("a.name") == F.col("b.name")) & (F.col("a.label") != F.col("b.label")) & _may_link())
    return pairs.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that may link by their sketches."""
    a, b = sketches.alias("a"), sketches.alias("b")
    return (pairs.alias("pair").join(a, F.col("pair.a") == F.col("a.key")).join(b, (F.col("pair.b") == F.col("b.key")) & _may_link())
            .select("pair.a", "pair.b"))


def _may_link() -> Column:
    """Whether the sketches of ``a`` and ``b`` leave it open that the sets are similar enough."""
    apart = sum(F.bit_count(F.col(f"a.odd{k}").bitwiseXOR(F.col(f"b.odd{k}"))) for k in range(SKETCH_WORDS))
    return 9 * apart <= F.col("a.size") + F.col("b.size")


def _verified(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough. Only sets that stand in a pair move."""
    sides = [members.join(pairs.select(F.col(side).alias("key")).distinct(), "key", "left_semi")
             .select(F.col("key").alias(side), F.col("elements").alias(f"in_{side}")) for side in "ab"]

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[similar(a, b) for a, b in zip(batch["in_a"], batch["in_b"], strict=True)], ["a", "b"]]

    return pairs.join(sides[0], "a").join(sides[1], "b").mapInPandas(check, "a long, b long")


def similar(a: bytes, b: bytes) -> bool:
    """Whether two sets, as bytes of sorted hashes, reach the similarity."""
    a, b = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    if 100 * min(len(a), len(b)) < 80 * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 80 * (len(a) + len(b) - both)


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after joining the groups that links connect; the others have failed once more."""
    name: Callable = lambda side: labels.select(F.col("key").alias(side), F.col("label").alias(f"l{side}"))
    joined = connected_components(links.join(name("a"), "a").join(name("b"), "b").select(
        F.col("la").alias("a"), F.col("lb").alias("b")))
    return stored(labels.join(joined, labels["label"] == joined["node"], "left").select(
        "key", F.coalesce("component", "label").alias("label"),
        F.when(F.col("component").isNull(), F.col("failed") + 1).otherwise(0).alias("failed")), "labels")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest identifier of their
    component, with their columns unchanged. Rows with a null identifier stay."""
    others = (_components(docs, id_col, text_col).where("id != component_id")
              .select(F.col("id").alias("dropped_id"), F.col("digest").alias("dropped_digest")).distinct())
    others = stored(others, "near_copies")  # small beside the texts, which then needn't move
    return docs.join(others, (docs[id_col] == F.col("dropped_id"))
                     & (F.xxhash64(docs[text_col]) == F.col("dropped_digest")), "left_anti")
