"""Encode documents into SentencePiece tokens, and decode them, with a suffix array.

Instead of trying every piece at every character, a batch's distinct pre-tokens
are joined into one text whose suffixes are sorted. Every piece then finds all
its occurrences by one binary search. The occurrences are the edges of a graph
over the characters; sorted by position, they are relaxed for all words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.pieces import Pieces, pre_tokens
from larder.llm.text import beside_doc, whole_rows

# Bytes of text that are split into pre-tokens at once, characters of new words whose
# suffixes are sorted at once, and words kept from one batch to the next. A character
# takes several hundred bytes while its word is split; all three bound a task's memory.
BATCH_BYTES = 250_000
SPLIT_CHARS = 50_000
MAX_WORDS = 100_000
# Tokens that are decoded before their texts are passed on.
BATCH_TOKENS = 250_000
# Path scores hold the sum of scores above these bits, and the number of tokens, negated, in them.
COUNT_BITS = 20
CHARS_PER_KEY = 4


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive parts of a list, each with sizes up to ``most`` in all, or with a single larger entry."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(start, end)
        start = end


class PieceEncoder:
    """Encodes texts and keeps the tokens of the words it has seen."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        # In order, as searching for sorted keys is much faster; those of several keys come last.
        texts = sorted(pieces.ids, key=lambda t: (len(t) > CHARS_PER_KEY, t))
        self.ids = np.array([pieces.ids[t] for t in texts], dtype=np.int32)
        self.edges = np.array([(pieces.scores[t] << COUNT_BITS) - 1 for t in texts])
        self.lengths = np.array([len(t) for t in texts])
        self.n_short = int(np.count_nonzero(self.lengths <= CHARS_PER_KEY))
        self.alphabet = np.unique(_chars("".join(texts)))
        self.places = np.zeros(int(self.alphabet[-1]) + 2, dtype=np.int32)
        self.places[self.alphabet] = np.arange(len(self.alphabet)) + 1
        self.n_keys = -(-pieces.longest // CHARS_PER_KEY)
        padded = np.zeros((len(texts), self.n_keys * CHARS_PER_KEY), dtype=np.int64)
        filled = np.arange(padded.shape[1]) < self.lengths[:, None]
        padded[filled] = self._letters(_chars("".join(texts)))
        self.low = _keys(padded)
        self.high = _keys(np.where(filled, padded, len(self.alphabet) + 1))
        self.long_beginnings = np.unique(self.low[0][self.n_short:])
        self.clear()

    def clear(self) -> None:
        self.words: dict[str, int] = {}
        self.starts, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.tokens = np.zeros(0, dtype=np.int32)

    def _letters(self, chars: np.ndarray) -> np.ndarray:
        """Places in the pieces' alphabet, from 1; 0 for other characters."""
        return self.places[np.minimum(chars, len(self.places) - 1)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null and empty texts."""
        split = [pre_tokens(text or "") for text in texts]
        if new := list(set().union(*split).difference(self.words)):
            for part in _parts(np.array([len(w) + 1 for w in new]), SPLIT_CHARS):
                self._learn(new[part])
        result = []
        for words in split:
            at = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))
            result.append(self.tokens[ragged(self.starts[at], self.counts[at])])
        if len(self.words) > MAX_WORDS:
            self.clear()
        return result

    def _learn(self, new: list[str]) -> None:
        counts, tokens = self._split(new)
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.tokens = np.concatenate([self.tokens, tokens])

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per word, and all words' tokens in a row."""
        lengths = np.array([len(w) for w in words])
        begin = np.cumsum(lengths + 1) - lengths - 1  # a separator that no piece holds ends each word
        chars = _chars("\0".join(words) + "\0")
        start, unit = self._occurrences(self._letters(chars))

        # Characters without a piece of their own get an edge too, worth one token per byte.
        single = np.zeros(len(chars), dtype=bool)
        single[start[self.lengths[unit] == 1]] = True
        single[begin + lengths] = True
        unknown, which = np.unique(chars[~single], return_inverse=True)
        spelt = [chr(c).encode("utf-8", "replace") for c in unknown]
        sizes = np.concatenate([np.ones(len(self.ids), dtype=np.int64), [len(b) for b in spelt]]).astype(np.int64)
        units = np.concatenate([self.ids, [self.pieces.byte_ids[b] for s in spelt for b in s]]).astype(np.int32)
        start = np.concatenate([start, np.flatnonzero(~single)])
        unit = np.concatenate([unit, len(self.ids) + which])
        worth = np.concatenate([self.edges, (self.pieces.unknown_score << COUNT_BITS) - sizes[len(self.ids):]])
        reach = np.concatenate([self.lengths, np.ones(len(unknown), dtype=np.int64)])

        path, last = self._relax(begin, lengths, start, start + reach[unit], worth[unit])
        counts, found = _walk_back(begin, lengths, start, last, path)
        token_units = unit[found]
        per_unit = sizes[token_units]
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), counts)
        return (np.bincount(word, per_unit, len(words)).astype(np.int64), units[ragged(first[token_units], per_unit)])

    def _occurrences(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece number of every occurrence of every piece.

        All suffixes are sorted by their first key, which finds the pieces that fit in one. Only
        suffixes that begin like a longer piece are sorted by all their keys.
        """
        width = self.n_keys * CHARS_PER_KEY
        padded = np.concatenate([letters, np.zeros(width, dtype=np.int64)])
        # A suffix's later keys are the first keys of the suffixes that start further on.
        firsts = _keys(np.lib.stride_tricks.sliding_window_view(padded, CHARS_PER_KEY))[0]
        suffixes = np.argsort(firsts[:len(letters)])
        key, short = firsts[suffixes], slice(self.n_short)
        low, high = np.searchsorted(key, self.low[0][short]), np.searchsorted(key, self.high[0][short], side="right")
        start, unit = suffixes[ragged(low, high - low)], np.repeat(np.arange(self.n_short), high - low)

        low = np.searchsorted(key, self.long_beginnings)
        suffixes = suffixes[ragged(low, np.searchsorted(key, self.long_beginnings, side="right") - low)]
        suffixes = suffixes[padded[suffixes + CHARS_PER_KEY] > 0]
        keys = [firsts[suffixes + k] for k in range(0, width, CHARS_PER_KEY)]
        order = np.lexsort(keys[::-1])
        suffixes, keys = suffixes[order], [key[order] for key in keys]
        low = _search(keys, [key[self.n_short:] for key in self.low], after=False)
        high = _search(keys, [key[self.n_short:] for key in self.high], after=True)
        return (np.concatenate([start, suffixes[ragged(low, high - low)]]),
                np.concatenate([unit, np.repeat(np.arange(self.n_short, len(self.ids)), high - low)]))

    @staticmethod
    def _relax(begin: np.ndarray, lengths: np.ndarray, start: np.ndarray, end: np.ndarray,
               worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every place in the text, the best score up to it and the edge that gives it.

        Edges are taken by their start's distance from its word's, so all words
        advance together. Edges of one step end in different places.
        """
        step = start - np.repeat(begin, lengths + 1)[start]
        order = np.argsort(step.astype(np.uint16 if lengths.max() < 65536 else np.int64), kind="stable")
        best = np.full(int(begin[-1] + lengths[-1]) + 2, np.iinfo(np.int64).min)
        best[begin] = 0
        last = np.full(len(best), -1)
        bounds = np.cumsum(np.bincount(step, minlength=1))
        for a, b in zip([0, *bounds[:-1]], bounds, strict=True):
            edge = order[a:b]
            score = best[start[edge]] + worth[edge]
            better = score > best[end[edge]]
            edge = edge[better]
            best[end[edge]], last[end[edge]] = score[better], edge
        return best, last


def _walk_back(begin, lengths, start, last, best) -> tuple[np.ndarray, np.ndarray]:
    """Edges on every word's best path: how many, and which, in text order."""
    place, word = begin + lengths, np.arange(len(begin))
    words, edges = [], []
    while len(word):
        edge = last[place]
        words.append(word)
        edges.append(edge)
        place = start[edge]
        on = place > begin[word]
        place, word = place[on], word[on]
    words, edges = np.concatenate(words[::-1]), np.concatenate(edges[::-1])
    order = np.argsort(words, kind="stable")
    return np.bincount(words, minlength=len(begin)), edges[order]


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _keys(letters: np.ndarray) -> list[np.ndarray]:
    """Rows of letters as a few whole numbers that sort alike."""
    return [sum(letters[:, k + i].astype(np.int64) << (15 * (CHARS_PER_KEY - 1 - i)) for i in range(CHARS_PER_KEY))
            for k in range(0, letters.shape[1], CHARS_PER_KEY)]


def _search(keys: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Where each wanted row belongs among the sorted keys, before or after its equals."""
    low, high = np.searchsorted(keys[0], wanted[0]), np.searchsorted(keys[0], wanted[0], side="right")
    searched = np.flatnonzero(low < high)  # most pieces don't occur, and are placed by their first key
    while len(searched):
        middle = (low[searched] + high[searched]) // 2
        less, equal = np.zeros(len(searched), dtype=bool), np.ones(len(searched), dtype=bool)
        for key, want in zip(keys[1:], wanted[1:], strict=True):
            less |= equal & (key[middle] < want[searched])
            equal &= key[middle] == want[searched]
        up = less | equal if after else less
        low[searched] = np.where(up, middle + 1, low[searched])
        high[searched] = np.where(up, high[searched], middle)
        searched = searched[low[searched] < high[searched]]
    return low


class PieceDecoder:
    """Turns token ids back into text."""

    def __init__(self, pieces: Pieces) -> None:
        spelt = {i: text.encode() for text, i in pieces.ids.items()} | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
        table = [spelt.get(i, b"") for i in range(max(spelt) + 1)]
        self.lengths = np.array([len(b) for b in table])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(table), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text, without the space that goes before it."""
        return self.bytes[ragged(self.starts[ids], self.lengths[ids])].tobytes().decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, pieces: Pieces, text_col: str = "text",
                     carry: list[str] | None = None) -> DataFrame:
    """One row per input row: ``doc`` (a struct of the ``carry`` columns, by
    default all) and ``tokens``, the text's token ids. Null and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(pieces)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            for part in _parts(sizes.astype(np.int64), BATCH_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                tokens = encoder.encode(rows.column("text").to_pylist())
                offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.ListArray.from_arrays(offsets, np.concatenate(tokens).astype(np.int32))],
                    ["doc", "tokens"])

    rows = docs.select(whole_rows(carry or docs.columns), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, beside_doc(rows, "tokens array<int>"))


def decode_tokens(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``tokens``; no tokens give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(pieces)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("tokens")), 0).to_numpy(zero_copy_only=False)
            for part in _parts(sizes.astype(np.int64), BATCH_TOKENS):
                rows = batch.slice(part.start, part.stop - part.start)
                column = rows.column("tokens")
                texts = [decoder.decode(column[i].values.to_numpy()) if column[i].is_valid else ""
                         for i in range(len(column))]
                yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    rows = encoded.select(whole_rows(encoded.columns), "tokens")
    return rows.mapInArrow(decode, beside_doc(rows, "text string")).select("doc.*", "text")
