"""Source divergence against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from larder.llm.divergence import audit_sources, distances

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def corpus() -> list[tuple]:
    rng = random.Random(5)
    words = [*(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)), "Größe", "ÀB", "É", "日本"]
    rows = []
    for i in range(300):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", "c", None, "Z"])
        # Each source favours its own part of the words; many counts are equal.
        favoured = words[ord(source) % 3::3] if source in ("a", "b") else words
        text = rng.choice([" ", "\n", "-", "7"]).join(rng.choices(favoured, k=rng.randrange(30)))
        rows.append((i, text.upper() if i % 9 == 0 else text, lang, source, "theirs", i))
    rows += [(300 + i, text, "xx", source, None, None) for i, (text, source) in enumerate(
        [(None, "a"), ("", "b"), ("123 ...", "c"), ("rare words only", "a")])]
    return [*rows, *rows[:20]]


def expected(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    found = set()
    texts = [(lang or "", source or "", [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")])
             for _, text, lang, source, *_ in rows]
    for lang in {own for own, *_ in texts}:
        docs = Counter(term for own, _, terms in texts if own == lang for term in set(terms))
        kept = sorted((t for t, n in docs.items() if n >= min_docs), key=lambda t: t.encode())
        counts = {source: Counter() for own, source, _ in texts if own == lang}
        for own, source, terms in texts:
            if own == lang:
                counts[source].update(t for t in terms if docs[t] >= min_docs)
        whole = sum(counts.values(), Counter())

        def shares(own, kept=kept):
            return {t: 1 + 10**9 * (own[t] + 2) // (sum(own.values()) + 2 * len(kept)) for t in kept}

        for source, own in counts.items():
            p, q = shares(own), shares(whole)
            other = {o: shares(c) for o, c in counts.items() if o != source}
            pairs = [(sum((p[t] - o[t]) ** 2 // (p[t] + o[t]) for t in kept), name) for name, o in other.items()]
            terms = [((p[t] - q[t]) ** 2 // (p[t] + q[t]), t) for t in kept if own[t] and p[t] > q[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                found |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize(("min_docs", "top"), [(10, 10), (1, 3)])
def test_ranks_equal_brute_force(spark, min_docs, top):
    rows = corpus()
    got = audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=min_docs, top=top).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected(rows, min_docs, top)


def test_terms_of_equal_value_are_ranked_by_name(spark):
    rows = [(i, "e d c b a", "en", "x", None, None) for i in range(2)] + [(9, "f", "en", "y", None, None)] * 2
    got = audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=1, top=3).where("part = 'term' and source = 'x'")
    assert [r["item"] for r in got.orderBy("rank").collect()] == ["a", "b", "c"]


def test_an_empty_table_gives_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_beyond_a_long_stay_exact():
    counts = np.array([[2**40, 5], [2**41, 7]])
    p, q = ([1 + 10**9 * (int(c) + 2) // size for c in own] for own, size in zip(counts, (2**42, 2**43), strict=True))
    value = sum((a - b) ** 2 // (a + b) for a, b in zip(p, q, strict=True))
    assert distances(counts, [2**42, 2**43]).tolist() == [[0, value], [value, 0]]
