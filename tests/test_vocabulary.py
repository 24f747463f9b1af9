"""The ingredient vocabulary chain against a plain-Python grouping of the
parsed terms and their heads, over every recipe of the odd tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from larder.plans import ingredients
from tests.conftest import data_dir


def _python_chain(spark, folder, n_items=50):
    freq = Counter(t for r in ingredients.parse_baskets(spark, folder).collect() for t in r["terms"])
    heads = {r["term"]: r["head"] for r in ingredients.normalize_terms(spark, folder).collect()}
    pool = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:max(200, 4 * n_items)]
    groups = defaultdict(list)
    for term, n in pool:
        head = heads[term]
        if len(head) >= 2:
            groups[head].append((term, n))
    vocab = {}
    for head, members in groups.items():
        rep = min(members, key=lambda m: (-m[1], len(m[0]), m[0]))[0]
        total = sum(n for _, n in members)
        for term, n in members:
            vocab[term] = (head, rep, n, total)
    reps = sorted({(v[1], v[3]) for v in vocab.values()}, key=lambda rt: (-rt[1], rt[0]))[:n_items]
    return freq, pool, groups, vocab, reps


def test_vocabulary_chain_matches_python(spark):
    folder = str(data_dir() / "odd")
    freq, pool, groups, vocab, reps = _python_chain(spark, folder)
    got_freq = {r["term"]: r["n"] for r in ingredients.term_frequency(spark, folder).collect()}
    assert got_freq == dict(freq)
    got_pool = [(r["rank"], r["term"], r["n"]) for r in ingredients.candidate_pool(spark, folder).orderBy("rank").collect()]
    assert got_pool == [(i + 1, t, n) for i, (t, n) in enumerate(pool)]
    got_groups = {r["head"]: (r["members"], r["size"]) for r in ingredients.variant_groups(spark, folder).collect()}
    assert got_groups == {h: (sorted((t for t, _ in m), key=lambda t: (len(t), t)), len(m)) for h, m in groups.items()}
    got_vocab = {r["term"]: (r["head"], r["representative"], r["n"], r["group_total"])
                 for r in ingredients.vocabulary(spark, folder).collect()}
    assert got_vocab == vocab
    got_top = [(r["item_index"], r["item"], r["group_total"]) for r in ingredients.top_items(spark, folder).orderBy("item_index").collect()]
    assert got_top == [(i, rep, total) for i, (rep, total) in enumerate(reps)]
    report = {r["representative"]: (r["members"], r["size"], r["mappings"], r["representatives"])
              for r in ingredients.vocabulary_report(spark, folder).collect()}
    by_rep = defaultdict(list)
    for term, (_, rep, _, _) in vocab.items():
        by_rep[rep].append(term)
    n_reps = len(by_rep)
    assert report == {rep: (sorted(ts, key=lambda t: (len(t), t)), len(ts), len(vocab), n_reps)
                      for rep, ts in by_rep.items() if len(ts) >= 2}


def test_search_and_distinct_texts_match_python(spark):
    folder = str(data_dir() / "odd")
    freq, _, _, vocab, _ = _python_chain(spark, folder)
    needles = [r["term"] for r in spark.read.parquet(folder + "/search_terms.parquet").collect()]
    expected = {(nd, t, v[1], t == v[1]) for nd in needles for t, v in vocab.items()
                if nd.lower() in t.lower() or nd.lower() in v[1].lower()}
    got = {tuple(r) for r in ingredients.search_vocabulary(spark, folder).collect()}
    assert got == expected
    assert {r["term"] for r in ingredients.normalize_terms(spark, folder).collect()} == set(freq)


def test_requested_pairs_get_the_pair_table_figures(spark):
    folder = str(data_dir() / "odd")
    top = {r["item"] for r in ingredients.top_items(spark, folder).collect()}
    pairs = {frozenset((r["item_a"], r["item_b"])): r for r in ingredients.pair_strength(spark, folder).collect()}
    asked = spark.read.parquet(folder + "/pair_requests.parquet").collect()
    expected = {r["request_id"]: frozenset((r["item_a"], r["item_b"])) for r in asked
                if r["item_a"] in top and r["item_b"] in top and r["item_a"] != r["item_b"]}
    got = {r["request_id"]: r for r in ingredients.requested_pair_strength(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for request, items in expected.items():
        n, tier = (pairs[items]["n"], pairs[items]["tier"]) if items in pairs else (0, "none")
        assert (got[request]["n"], got[request]["tier"]) == (n, tier)
