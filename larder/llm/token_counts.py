"""Token counts of documents, from a trie of their distinct pre-tokens.

Words of a language share beginnings. The pre-tokens of a task's documents go
into one trie; the forward score of a node (the best sum of piece scores up to
that character) is worked out once for all words that run through it, and the
node where a word ends holds its token count. A document's count is then a sum
of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.pieces import Pieces, pre_tokens
from larder.llm.text import beside_doc, whole_rows

# A task starts a new trie when its own has this many nodes, to bound its memory.
MAX_NODES = 1_000_000
# Forward scores hold the sum of scores above these bits, and the number of tokens, negated, in them.
COUNT_BITS = 40


class TokenTrie:
    """Pre-tokens seen so far, with the token count of each."""

    def __init__(self, pieces: Pieces) -> None:
        self.longest = pieces.longest
        self.unknown = pieces.unknown_score << COUNT_BITS
        self.edges = {text: (score << COUNT_BITS) - 1 for text, score in pieces.scores.items()}
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.forward = [0]
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Insert a pre-token and return its token count."""
        node, scores = 0, [0]
        for end, char in enumerate(word, 1):
            child = self.children[node].get(char)
            if child is None:
                child = len(self.forward)
                self.children[node][char] = child
                self.children.append({})
                self.forward.append(self._best(word, end, scores))
            node = child
            scores.append(self.forward[node])
        self.counts[word] = tokens = -self.forward[node] & ((1 << COUNT_BITS) - 1)
        return tokens

    def _best(self, word: str, end: int, scores: list[int]) -> int:
        edge = self.edges.get(word[end - 1])
        best = scores[end - 1] + (self.unknown - len(word[end - 1].encode("utf-8", "replace"))
                                  if edge is None else edge)
        for start in range(max(0, end - self.longest), end - 1):
            edge = self.edges.get(word[start:end])
            if edge is not None and scores[start] + edge > best:
                best = scores[start] + edge
        return best

    def total(self, text: str | None) -> int:
        """Number of tokens of a text; 0 for null."""
        words = pre_tokens(text or "")
        for word in set(words):
            if word not in self.counts:
                self.count(word)
        total = sum(map(self.counts.__getitem__, words))
        if len(self.forward) > MAX_NODES:
            self.clear()
        return total


def count_tokens(docs: DataFrame, pieces: Pieces, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per input row: ``doc`` (a struct of the ``carry`` columns, by
    default all) and ``n_tokens``. Null and empty texts have no tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TokenTrie(pieces)
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "n_tokens": [trie.total(text) for text in batch["text"]]})

    rows = docs.select(whole_rows(carry or docs.columns), F.col(text_col).alias("text"))
    return rows.mapInPandas(count, beside_doc(rows, "n_tokens long"))
