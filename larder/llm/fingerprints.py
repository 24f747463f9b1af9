"""Document fingerprints from the words that tell documents apart.

Very frequent words say nothing about a text, and very rare ones are often typing
errors, so only words in a band of document frequencies count: the lexicon. Its
words are dealt at random into ``PARTS`` smaller lexicons. Each of these is halved
at random again and again for as long as it still holds a word of the text. What
is left, mostly a single word, is sorted and hashed.

Equal texts have equal fingerprints. An edit changes only the hashes of those parts
that lose or gain one of these few words, so the share of equal hashes says how
much of their vocabulary two texts have in common, for short and long texts alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text import lower_ascii, words

PARTS = 64
# Share of the documents that a word of the lexicon occurs in.
RAREST, MOST_FREQUENT = 0.001, 0.05
# The lexicon is kept as one bit for each of so many cells that words fall into by hash.
CELL_BITS = 20
_REST = (1 << 58) - 1  # a word's hash without the six bits that name its part


def lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST,
            most_frequent: float = MOST_FREQUENT) -> list[int]:
    """Cells of the words whose share of documents lies in the band, as bits of ``2**CELL_BITS / 64`` longs.

    Its size is the same for any corpus. A word outside the band that shares its
    cell with one inside counts too.
    """
    terms = docs.select(F.explode(F.array_append(_terms(F.col(f"`{text_col}`")), F.lit(None).cast("long"))).alias("term"))
    counts = terms.groupBy("term").agg(F.count("*").alias("n"))  # the null term counts the documents
    cell = F.col("term").bitwiseAND((1 << CELL_BITS) - 1)
    n_docs = docs.agg(F.count("*")).scalar()
    bits = (counts.where("term is not null").where(F.col("n").between(rarest * n_docs, most_frequent * n_docs))
            .groupBy(F.shiftright(cell, 6).alias("at"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(63).cast("int"))).alias("bits")))
    found = dict(bits.collect())
    return [found.get(at, 0) for at in range(1 << CELL_BITS - 6)]


def _terms(text: Column) -> Column:
    """Hashes of a text's distinct words, A to Z lower-cased."""
    return F.array_distinct(F.transform(words(lower_ascii(text)), lambda word: F.xxhash64(word)))


def add_fingerprints(docs: DataFrame, cells: list[int], columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``columns`` maps new names to those of the texts.

    A fingerprint holds up to ``PARTS`` entries, the part and its hash in
    hexadecimal digits. A text without any word of the lexicon is fingerprinted by
    all its words, and one without words, or null, has an empty fingerprint.
    """
    # Read as text, the bits become one constant of the plan, however many there are.
    known = F.split(F.lit(",".join(map(str, cells))), ",").cast("array<long>")
    in_lexicon = lambda term: F.getbit(
        F.get(known, F.shiftright(term.bitwiseAND((1 << CELL_BITS) - 1), 6).cast("int")),
        term.bitwiseAND(63).cast("int")) == 1
    for name, text_col in columns.items():
        terms, starts = F.col(f"`{name} terms`"), F.col(f"`{name} starts`")
        docs = docs.withColumn(f"{name} terms", F.sort_array(_terms(F.col(f"`{text_col}`"))))
        docs = docs.withColumn(f"{name} terms", F.when(F.exists(terms, in_lexicon), F.filter(terms, in_lexicon))
                               .otherwise(terms))
        docs = docs.withColumn(f"{name} starts", F.array_compact(F.transform(terms, _begins(terms))))
        docs = docs.withColumn(name, F.array_join(F.transform(starts, _entry(terms, starts)), " "))
        docs = docs.drop(f"{name} terms", f"{name} starts")
    return docs.withColumns({name: F.coalesce(name, F.lit("")) for name in columns})


def _part(term: Column) -> Column:
    return F.shiftrightunsigned(term, 58)


def _begins(terms: Column) -> Callable[[Column, Column], Column]:
    """Position of a term that is the first of its part, else null."""
    return lambda term, at: F.when((at == 0) | (_part(term) != _part(F.get(terms, at - 1))), at)


def _entry(terms: Column, starts: Column) -> Callable[[Column, Column], Column]:
    """Part and hash of what is left of the part whose terms begin at a start."""

    def entry(start: Column, nth: Column) -> Column:
        first = F.get(terms, start)
        own = F.slice(terms, start + 1, F.coalesce(F.get(starts, nth + 1), F.size(terms)) - start)
        # The first has the most leading zeros. Those with as many are left after equally many halvings.
        last = F.filter(own, lambda term: term.bitwiseXOR(first).bitwiseAND(_REST)
                        <= term.bitwiseAND(first).bitwiseAND(_REST))
        return F.concat(F.lpad(F.hex(_part(first)), 2, "0"), F.right(F.hex(F.xxhash64(last)), F.lit(5)))

    return entry


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the parts that either fingerprint has, from 0 to 1.

    Equal fingerprints, empty ones included, have likeness 1.
    """
    a, b = F.split(a, " "), F.split(b, " ")
    parts = lambda entries: F.transform(entries, lambda own: F.left(own, F.lit(2)))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(parts(a), parts(b)))
