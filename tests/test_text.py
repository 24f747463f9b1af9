"""Ingredient text expressions: worked cases, and properties over every text of the odd tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from larder.functions.text import (
    FILLER_WORDS, STOP_WORDS, clean_term, count_list_items, head_word, literal_elements, parse_list_literal, split_tokens,
)
from tests.conftest import data_dir

CLEAN_CASES = [
    ("large eggs", "eggs"), ("fresh ground black pepper", "black pepper"), ("unsalted butter", "unsalted butter"),
    ("red onions", "red onions"), ("whole milk", "milk"), ("extra virgin olive oil", "extra virgin olive oil"),
    ("2 cups Flour", "flour"), ("2 large eggs", "arge eggs"), ("1/2 cup sugar", "1 sugar"),
    ("all-purpose flour", "all-purpose flour"), ("jalapeño", "jalapeño"), ("fresh", ""), (None, ""),
    ("  Tabs\tand\nnewlines  ", "tabs and newlines"), ("½ cup milk", "½ cup milk"),
]
HEAD_CASES = [
    ("large eggs", "egg"), ("fresh ground black pepper", "pepper"), ("unsalted butter", "butter"),
    ("red onions", "onion"), ("whole milk", "milk"), ("extra virgin olive oil", "olive"), ("2 cups Flour", "flour"),
    ("2 large eggs", "egg"), ("1/2 cup sugar", "sugar"), ("arge eggs", "arge"), ("all-purpose flour", "purpose"), ("baking powder", "baking"),
    ("sweet and sour", "sweet"), ("jalapeño", "jalape"), ("fresh", "fresh"), (None, ""),
    ("berries", "berry"), ("tomatoes", "tomato"), ("apples", "appl"), ("pies", "pi"), ("peaches", "peache"),
    ("cheeses", "cheese"), ("bananas", "bananas"),
]
LIST_CASES = [
    ("['salt', 'large eggs']", 2, ["salt", "eggs"]),
    ("['salt, coarse', 'ox']", 3, ["salt coarse"]),
    ('["baker\'s yeast"]', 1, ["bakers yeast"]),
    ("['salt',]", 2, ["salt"]),
    ("salt, pepper", 2, ["salt pepper"]),
    ("[]", 0, []),
    (None, None, []),
    ("('salt', 'sugar')", 2, ["salt", "sugar"]),
    ("['it\\'s', 'ox tail']", 2, ["its", "ox tail"]),
    (r"['salt\xa0flakes', 'cr\u00e8me', '\143ream']", 3, ["salt flakes", "crème", "cream"]),
    (r"['back\\\\x41slash']", 1, ["backx41slash"]),
    ("['broken', 'literal'", 2, ["broken literal"]),
    (" \t ", 0, [""]),
    ("  [ ]  ", 0, []),
    (" [ 'salt' , 'thyme' ] ", 2, ["salt", "thyme"]),
    ("salt,, ,thyme,", 2, ["salt thyme"]),
    ("['red ' 'salt', 'thyme']", 2, ["red salt", "thyme"]),
    ("['sea'\n\"salt\",]", 2, ["seasalt"]),
    (r"['\U00110000 salt']", 1, ["u00110000 salt"]),
    (r"['\x4 salt', '\u00e salt']", 2, ["x4 salt u00e salt"]),
    (r"['\ud800salt']", 1, ["salt"]),
    (r"['sea\x00salt', 'a\\\x41bc']", 2, ["seasalt", "aabc"]),
]


def _apply(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["r"] for r in df.select("i", expr(F.col("s")).alias("r")).orderBy("i").collect()]


def test_clean_term_cases(spark):
    raws = [raw for raw, _ in CLEAN_CASES]
    expected = [e for _, e in CLEAN_CASES]
    assert _apply(spark, clean_term, raws) == expected


def test_head_word_cases(spark):
    terms = [t for t, _ in HEAD_CASES]
    expected = [e for _, e in HEAD_CASES]
    assert _apply(spark, head_word, terms) == expected


def test_list_cases(spark):
    texts = [t for t, _, _ in LIST_CASES]
    assert _apply(spark, count_list_items, texts) == [c for _, c, _ in LIST_CASES]
    assert _apply(spark, parse_list_literal, texts) == [t for _, _, t in LIST_CASES]


def test_escapes_of_raw_elements(spark):
    text = r"""['a\x00b', "\\x41", '\'"\n\q', 'é' "\u00e9\U0001F9C2"]"""
    assert _apply(spark, literal_elements, [text]) == [["a\0b", r"\x41", "'\"\n\\q", "éé\U0001F9C2"]]


def test_stop_words_are_complete():
    assert len(STOP_WORDS) == len(set(STOP_WORDS)) == 137
    assert len(FILLER_WORDS) == 12


def test_every_odd_ingredient_text(spark):
    recipes = spark.read.parquet(str(data_dir() / "odd" / "recipes.parquet")).select("ingredients").distinct()
    out = recipes.select("ingredients", parse_list_literal(F.col("ingredients")).alias("terms"),
                         split_tokens(F.col("ingredients")).alias("tokens")).collect()
    assert len(out) > 100
    for r in out:
        words = {word for term in r["terms"] for word in term.split(" ")}
        assert not words & set(FILLER_WORDS), r["ingredients"]
        assert all(term == term.lower().strip() for term in r["terms"]), r["ingredients"]
        if r["ingredients"] is not None:
            expected = [p.lower().strip() for p in re.split(r"[,|]", r["ingredients"])]
            assert r["tokens"] == [p for p in expected if p], r["ingredients"]


def test_every_odd_term_head(spark):
    terms = (spark.read.parquet(str(data_dir() / "odd" / "recipes.parquet"))
             .select(F.explode(parse_list_literal(F.col("ingredients"))).alias("t")).distinct())
    for r in terms.select("t", head_word(F.col("t")).alias("h")).collect():
        assert re.fullmatch("[a-z0-9]*", r["h"]), r["t"]
        # A head is a word of the term, but for its plural ending.
        assert r["h"].removesuffix("y") in r["t"].lower(), r["t"]
