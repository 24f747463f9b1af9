"""The corpus operators against brute-force versions, on small rows with odd cases.

All texts are made up for the tests, card numbers and addresses too.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import near_dedup, piece_codec
from larder.llm.byte_classifier import score_documents, train, train_on
from larder.llm.exact_dedup import drop_duplicates, mark_duplicates
from larder.llm.host_quality import apply_host_verdicts, judge_hosts, keep_good, measure
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.mixing import cyclic_weights, mix_sources, shard_quota, targets, write_order
from larder.llm.near_dedup import drop_near_duplicates, index_entries, link_components
from larder.llm.piece_codec import PieceEncoder, decode_tokens, encode_documents
from larder.llm.pieces import load_pieces
from larder.llm.pseudonyms import pseudonymize
from larder.llm.repeated_text import mark_repeats, remove_repeats
from larder.llm.scratch import stored
from larder.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, source string, kept string, digest long"  # two names that operators use too
WORDS = [f"w{i}" for i in range(400)]


def texts() -> list[str | None]:
    """Random texts, exact and near copies of them, shared passages, and odd ones."""
    rng = random.Random(3)
    made = [" ".join(rng.choices(WORDS, k=rng.choice([3, 6, 12, 40, 150]))) for _ in range(60)]
    for text in made[:30]:
        words = text.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
            made.append(" ".join(words))
    passage = " ".join(rng.choices(WORDS, k=70))
    made += [f"{rng.choice(WORDS)} {passage}\n{rng.choice(WORDS)} é" for _ in range(5)]
    return [*made, *made[:5], made[7].upper(), None, "", " \n\t ", "x" * 3000, "ÀÉ àé", "a\nb\na\na", "word " * 50]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "theirs", i) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_equal_texts(docs, keep, best):
    groups = {}
    for i, text in enumerate(texts()):
        groups.setdefault(lower(text), []).append(i)
    got = {r["doc"]["doc_id"]: r for r in mark_duplicates(docs, keep=keep).collect()}
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (best(ids), len(ids), i == best(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_leave_one(spark, docs):
    twice = docs.union(docs).union(spark.createDataFrame([(None, "w1", None, None, None)] * 2, SCHEMA))
    kept = drop_duplicates(twice)
    assert kept.columns == docs.columns
    assert kept.count() == len({lower(t) for t in texts()} | {"w1"})


def test_dropping_copies_leaves_the_texts_in_place(spark):
    rows = [(n, f"made-up text {n % 300}") for n in range(600)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")
    try:
        kept = drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(300))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_text_measures(docs):
    got = {r["doc"]["doc_id"]: r for r in measure(docs).collect()}
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (
            len(words), len(repeated), len(lines) - len(set(lines)))
        assert got[i]["base_failed"] == (len(words) < 10 or len(repeated) * 5 > len(words))


def test_bad_hosts_take_their_documents_along(spark):
    good = " ".join(WORDS[:30])
    rows = ([(i, good if i % 10 == 0 else "bad", "spam", "", 0) for i in range(200)]
            + [(i, "bad" if i % 9 == 0 else good, f"host{i % 20}", "", 0) for i in range(200, 2000)]
            + [(2000, "bad", "unlucky", "", 0)])
    measured = measure(spark.createDataFrame(rows, SCHEMA))
    assert [r["host"] for r in judge_hosts(measured).where("rejected").collect()] == ["spam"]
    assert apply_host_verdicts(measured).where("kept").count() == 1600
    assert keep_good(spark.createDataFrame([], SCHEMA)).count() == 0


def test_clean_hosts_stay_where_most_documents_fail(spark):
    good = " ".join(WORDS[:30])
    rows = [(i, "bad", f"host{i % 20}", "", 0) for i in range(200)] + [(200, good, "clean", "", 0), (201, good, "clean", "", 0)]
    for docs in (rows, [(i, good if i % 3 == 0 else "bad", f"host{i // 3}", "", 0) for i in range(90)] + rows[200:]):
        measured = measure(spark.createDataFrame(docs, SCHEMA))
        assert "clean" not in {r["host"] for r in judge_hosts(measured).where("rejected").collect()}
        assert apply_host_verdicts(measured).where("kept").count() == 2


def test_targets_share_what_small_sources_cannot_give():
    assert targets({"a": 10, "b": 100, None: 100}, {"a": 3, "b": 1, None: 2}, 1.0, 2.0) == pytest.approx(
        {"a": 20, "b": 190 / 3, None: 380 / 3})
    assert cyclic_weights([None, "b", "a"], (3, 1)) == {"a": 3, "b": 1, None: 3}


def test_mix_meets_its_targets(docs):
    weigh = lambda sources: cyclic_weights(sources, (3, 1, 2))
    mixed = mix_sources(docs, weigh, share=1.5, shard_words=2000)
    rows = mixed.select("doc.doc_id", "doc.source", "size", "target", "shards").collect()
    for _, group in itertools.groupby(sorted(rows, key=lambda r: str(r["source"])), key=lambda r: r["source"]):
        group = list(group)
        assert sum(r["size"] * len(r["shards"]) for r in group) == pytest.approx(group[0]["target"], rel=0.05, abs=10)
    assert max(len(r["shards"]) for r in rows) <= 2
    again = mix_sources(docs, weigh, share=1.5, shard_words=2000).select("doc.doc_id", "shards")
    assert {r["doc_id"]: r["shards"] for r in rows} == {r["doc_id"]: r["shards"] for r in again.collect()}
    written = write_order(mixed)
    assert written.columns == docs.columns and written.count() == sum(len(r["shards"]) for r in rows)


def test_shards_split_every_source_exactly():
    import numpy as np
    quota = np.array([100, 7, 0, 33])
    shares = [shard_quota(quota, 9, shard) for shard in range(9)]
    assert (sum(count for _, count in shares) == quota).all()
    assert all((first + count == after).all() for (first, count), (after, _) in itertools.pairwise(shares))


def shingle_set(text):
    words = lower(text).encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(docs):
    sets = [shingle_set(text) for text in texts()]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in link_components(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == {i for i, g in enumerate(group) if i == g}


def test_texts_under_one_identifier_are_compared_apart(spark):
    rng = random.Random(8)
    first, second, alone = ([rng.choice(WORDS) for _ in range(100)] for _ in range(3))
    rows = [(0, first), (5, [*first, "w1"]), (5, second), (5, alone), (7, [*second, "w2"]), (7, first[::-1])]
    docs = spark.createDataFrame([(i, " ".join(words), "", "", n) for n, (i, words) in enumerate(rows)], SCHEMA)
    got = sorted((r["id"], r["component_id"]) for r in link_components(docs).collect())
    assert got == [(0, 0), (5, 0), (5, 5), (5, 5), (7, 5), (7, 7)]
    assert sorted(r["digest"] for r in drop_near_duplicates(docs).collect()) == [0, 2, 3, 5]


def test_texts_with_a_common_passage_are_not_tested_in_full(spark, monkeypatch):
    rng, pairs = random.Random(5), []

    def watched(df, name):
        table = stored(df, name)
        if name == "pairs":
            pairs.extend(table.collect())
        return table

    monkeypatch.setattr(near_dedup, "stored", watched)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))  # all words are made up for the test
    passage = [word() for _ in range(180)]
    rows = [(n, " ".join([*passage, *(word() for _ in range(60))])) for n in range(20)]
    rows.append((20, rows[7][1] + " more"))
    groups = {r["id"]: r["component_id"] for r in link_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {n: n for n in range(20)} | {20: 7}
    assert len(pairs) <= 2  # at most the copy and its original, from either side


def test_index_has_a_common_entry_for_every_linked_pair():
    import numpy as np
    rng = np.random.default_rng(1)
    for size in [4, 5, 6, 9, 10, 14, 15, 21, 30, 47, 70, 104, 300] * 20:
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        changed = size // 9
        b = np.unique(np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]))
        entries = [{n for _, names in index_entries(s) for n in names.tolist()} for s in (a, b)]
        assert entries[0] & entries[1]


def test_repeated_passages(docs):
    data = [(text or "").encode() for text in texts()]
    often = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    got = {r["id"]: r for r in remove_repeats(mark_repeats(docs)).collect()}
    for i, text in enumerate(data):
        gone = {k + j for k in range(len(text) - 199) if often[text[k:k + 200]] > 1 for j in range(200)}
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def line_texts():
    """Texts of several lines, with exact and near copies, and many near copies of one line."""
    rng = random.Random(5)
    lines = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 5, 9, 30, 60]))) for _ in range(80)]
    common = rng.choices(WORDS, k=50)
    for _ in range(60):
        changed = rng.choice([common, *map(str.split, lines)]).copy()
        changed[rng.choice([0, -1, len(changed) // 2])] = rng.choice(WORDS)
        lines += [" ".join(changed), " ".join([*common[:rng.randrange(40, 50)], rng.choice(WORDS)])]
    made = ["\n".join(rng.choices([*lines, "", " \t"], k=rng.randrange(1, 12))) for _ in range(80)]
    return [*made, made[3].upper(), None, "", "\n\n", lines[5] + "\r\n" + lines[5]]


def test_lines_that_match_an_earlier_one_go(spark):
    earlier, expected = [], {}
    for i, text in enumerate(line_texts()):
        left = []
        for line in (text or "").split("\n"):
            found = shingle_set(line)
            if not any(found and 100 * len(found & s) >= 80 * len(found | s) for s in earlier):
                left.append(line)
            earlier.append(found)
        expected[i] = None if text is None else "\n".join(left)
    rows = [(i, text, None, "theirs", i) for i, text in enumerate(line_texts())]
    got = drop_repeated_lines(spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)).collect()
    assert {r["doc"]["doc_id"]: r["text"] for r in got} == expected and len(got) == len(rows) + 1
    sizes = {i: len(text.split("\n")) if text is not None else 0 for i, text in enumerate(line_texts())}
    assert {r["doc"]["doc_id"]: r["n_lines"] for r in got} == sizes


def test_tokens_round_trip(docs, pieces):
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, pieces).select("doc.doc_id", "n_tokens").collect()}
    rows = decode_tokens(encode_documents(docs, pieces), pieces).select("doc.doc_id", "tokens", "text").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: text or "" for i, text in enumerate(texts())}
    assert {r["doc_id"]: len(r["tokens"]) for r in rows} == counts


def test_new_words_are_split_in_small_parts(pieces, monkeypatch):
    whole, sizes = PieceEncoder(pieces).encode(texts()), []
    monkeypatch.setattr(piece_codec, "SPLIT_CHARS", 50)
    encoder = PieceEncoder(pieces)
    split = encoder._split
    monkeypatch.setattr(encoder, "_split", lambda words: sizes.append((len(words), sum(map(len, words)))) or split(words))
    assert [t.tolist() for t in encoder.encode(texts())] == [t.tolist() for t in whole]
    assert all(n == 1 or chars <= 50 for n, chars in sizes) and len(sizes) > 1


def test_pseudonyms_keep_formats_and_links(spark):
    rows = ["pay 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112", "born 1999-02-28, not 1999-02-30",
            "from 10.0.0.1. Again 10.0.0.1, not 300.0.0.1", "call +1 (017) 555-7713", "ask ann.7@example.com", "", None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r["text"] for r in pseudonymize(docs, "a key").orderBy("doc.doc_id").collect()]
    shape = lambda text: re.sub("[a-z]", "a", re.sub("[0-9]", "9", text))
    spaced, plain = re.search(r"pay ([0-9 ]+) or ([0-9]+),", got[0]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and got[0].endswith("not 4111111111111112")
    assert got[1].endswith("not 1999-02-30") and "1999-02-28" not in got[1]
    assert len(set(re.findall(r"[0-9.]+[0-9]", got[2]))) == 2 and "10.0.0.1" not in got[2]
    assert shape(got[3]) == shape(rows[3]) and got[3] != rows[3]
    assert shape(got[4]) == shape(rows[4]) and got[4] != rows[4]
    assert got[5:] == ["", None]


def test_plans_do_not_show_the_key(spark):
    docs = spark.createDataFrame([(1, "call 663-555-6869")], "doc_id long, text string")
    for key in ("top secret", "it's \\ another"):
        found = pseudonymize(docs, key)
        assert found.first()["n_replaced"] == 1
        assert key not in found._jdf.queryExecution().toString()


def pseudonymized(spark, rows):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return [r["text"] for r in pseudonymize(docs, "a key").orderBy("doc.doc_id").collect()]


def test_numbers_beside_a_card_stay_apart(spark):
    card, spaced = "4111111111111111", "4111 1111 1111 1111"  # the usual example number, no real card
    around = ["{}", "{} 12/27", "{} 123", "2 {}", "12/2027 {} 123", "{}-1", "7 {} {}", "{} 663 555"]
    got = pseudonymized(spark, [text.replace("{}", form) for form in (card, spaced) for text in around])
    for form, first in ((card, 0), (spaced, len(around))):
        assert re.sub("[0-9]", "9", got[first]) == re.sub("[0-9]", "9", form) and got[first] != form
        assert got[first:first + len(around)] == [text.replace("{}", got[first]) for text in around]
    amex, long = pseudonymized(spark, ["3782 822463 10005 1234", "6212 3456 7890 1234 569"])  # made up or usual examples
    assert re.fullmatch("[0-9]{4} [0-9]{6} [0-9]{5} 1234", amex) and "822463" not in amex
    assert re.fullmatch("([0-9]{4} ){4}[0-9]{3}", long) and "3456" not in long


def test_phone_layouts(spark):
    # Made-up numbers; those of a line are the same number.
    same = [["+1 (663) 555-6869", "(663) 555-6869", "(663)555-6869", "663-555-6869", "663.555.6869", "663 555 6869",
             "+1-663-555-6869", "1-663-555-6869", "+1.663.555.6869", "+16635556869"],
            ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "(020) 7946 0958", "+442079460958"],
            ["+33 1 23 45 67 89", "01 23 45 67 89", "+33.1.23.45.67.89"], ["+49 30 1234567"], ["+351 21 123 4567"]]
    layouts = [layout for group in same for layout in group]
    got = dict(zip(layouts, pseudonymized(spark, [f"call {layout} 12 times" for layout in layouts]), strict=True))
    for group in same:
        numbers = set()
        for layout in group:
            text = got[layout]
            assert re.sub("[0-9]", "9", text) == re.sub("[0-9]", "9", f"call {layout} 12 times")
            assert layout not in text and text.endswith(" 12 times")
            numbers.add(re.sub("[^0-9]", "", text[:-9])[-8:])
        assert len(numbers) == 1
    plain = ["6635556869", "+0 663 555", "978-3-16-148410-0", "3.14159 2653", "192.168.300.1"]
    assert pseudonymized(spark, plain) == plain


def test_date_orders(spark):
    same = ["1999-02-28", "1999/02/28", "1999.02.28", "28.02.1999", "02/28/1999", "28/02/1999", "28-02-1999", "02-28-1999",
            "28.2.1999", "2/28/1999"]
    got = pseudonymized(spark, [f"born {date}." for date in same])
    year, month, day = got[0][5:-1].split("-")
    assert (year, month, day) != ("1999", "02", "28")
    forms = ["{y}-{m}-{d}", "{y}/{m}/{d}", "{y}.{m}.{d}", "{d}.{m}.{y}", "{m}/{d}/{y}", "{d}/{m}/{y}", "{d}-{m}-{y}",
             "{m}-{d}-{y}"]
    assert got[:8] == [f"born {form.format(y=year, m=month, d=day)}." for form in forms]
    assert got[8:] == [f"born {int(day)}.{int(month)}.{year}.", f"born {int(month)}/{int(day)}/{year}."]
    assert "28.02" not in pseudonymized(spark, ["28.02.1999-28.02.2001"])[0]
    plain = ["30.02.1999", "13/13/1999", "1.2.3", "1.2.1999.4"]
    assert pseudonymized(spark, plain) == plain


def test_dates_in_two_orders_never_fall_together(spark):
    dates = spark.range(3000).select(F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
    both = dates.select(F.explode(F.array(*[F.date_format("date", order) for order in ("MM/dd/yyyy", "dd/MM/yyyy")])).alias(
        "text")).distinct()
    assert pseudonymize(both, "a key").select("text").distinct().count() == both.count()


def test_pseudonyms_are_a_permutation(spark):
    days = spark.range(3000).select(F.col("id").alias("doc_id"), F.date_format(
        F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonymize(days, "a key").select("text").distinct().count() == 3000


def test_classifier_learns_held_out_texts(spark):
    rng = random.Random(9)
    clean = lambda: " ".join(rng.choices(WORDS, k=60))
    rows = [(i, clean() if i % 2 else clean().replace(" ", "## "), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = train_on(docs.where("doc_id < 250"), docs.where("doc_id < 250").select("doc_id", "quality"))
    scored = score_documents(docs.where("doc_id >= 250"), net)
    assert scored.where((F.col("score") >= 0.5).cast("int") == F.col("doc.quality")).count() >= 0.95 * 150
    assert train([], []).score(None) == pytest.approx(0.5, abs=0.3)


def test_empty_tables(spark, pieces):
    none = spark.createDataFrame([], SCHEMA)
    results = [mark_duplicates(none), link_components(none), remove_repeats(mark_repeats(none)), count_tokens(none, pieces),
               encode_documents(none, pieces), pseudonymize(none, "a key"),
               drop_repeated_lines(none), mix_sources(none, lambda sources: cyclic_weights(sources, (1,)))]
    assert [df.count() for df in results] == [0] * len(results)
