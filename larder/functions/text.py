"""Ingredient text expressions: cleaning, head words, list-literal parsing.

All functions take and return Columns and use only built-in functions and
higher-order array functions, so Catalyst keeps them in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace`` sees it, written as a Java regex class.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A quantity followed by a unit, removed from ingredient entries. There is
# deliberately no word boundary, so "2 large eggs" loses "2 l".
QUANTITY_UNIT = r"[0-9]+\.?[0-9]*" + WS + r"*(cups?|tablespoons?|teaspoons?|ounces?|pounds?|grams?|ml|l)"

# Anything that is not a Unicode letter, digit, underscore, white space or '-'.
NON_WORD = r"[^\p{L}\p{N}_" + WS[1:-1] + r"-]"

# Filler words dropped from cleaned ingredient entries (12 words, sorted).
FILLER_WORDS = [
    "chopped", "crushed", "diced", "dried", "fresh", "ground",
    "large", "medium", "minced", "sliced", "small", "whole",
]

# Stop words ignored when choosing an ingredient's head word (137 words, sorted).
STOP_WORDS = """
a aged an and bad bag bagged baked best big bitter black bland boiled bone boneless bottle bottled box
boxed brand breast bright brown can canned chopped coarse container cooked crispy crunchy crushed dark
deep diced diet dried extra fat fillet fine for free fresh fried frozen full golden good grade granulated
grated green grilled ground half hard heavy hot huge in jar jarred kind large lean leg light little low
medium mild minced natural new non of old on or organic package packaged pale powdered premium pure
quality quarter raw red reduced roasted rough salted salty sharp shredded skim skin skinless sliced small
smoked smooth soft sort sour spicy steak steamed strong style sweet tender the thick thigh thin tiny to
top trimmed type unsalted untrimmed variety virgin weak white whole wing with without yellow zero
""".split()


def _words_literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(c, "^" + WS + "+|" + WS + "+$", "")


def clean_term(c: Column) -> Column:
    """Canonical form of one raw ingredient entry; null gives ``""``.

    Lower-case; delete quantities with units; delete characters other than
    letters, digits, ``_``, white space and ``-``; collapse white space and
    strip; drop the filler words. (Stripping before the quantity pass would
    change nothing: the pattern never matches leading or trailing space.)
    """
    s = F.regexp_replace(F.lower(c), QUANTITY_UNIT, "")
    s = F.regexp_replace(s, NON_WORD, "")
    s = F.trim(F.regexp_replace(s, WS + "+", " "))
    words = F.filter(F.split(s, " "), lambda w: ~F.array_contains(_words_literal(FILLER_WORDS), w))
    return F.coalesce(F.array_join(words, " "), F.lit(""))


def _first_longest(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(""), lambda acc, w: F.when(F.length(w) > F.length(acc), w).otherwise(acc))


def _singular(w: Column) -> Column:
    n = F.length(w)
    ends = w.endswith
    return (
        F.when(ends("ies") & (n > 4), F.concat(w.substr(F.lit(1), n - 3), F.lit("y")))
        .when(ends("es") & (n > 3) & ~(ends("ses") | ends("ches") | ends("shes") | ends("xes")), w.substr(F.lit(1), n - 2))
        .when(ends("s") & (n > 3) & ~(ends("ss") | ends("us") | ends("is") | ends("as") | ends("os")), w.substr(F.lit(1), n - 1))
        .otherwise(w)
    )


def head_word(c: Column) -> Column:
    """The singular head word of a cleaned term, or ``""``.

    Lower-case; everything but ASCII letters and digits separates tokens;
    tokens of one character and stop words are dropped (if nothing is left,
    the first longest token of 2+ characters is used); each token is made
    singular by crude suffix rules; the first longest result wins.
    """
    t = py_strip(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), "[^a-z0-9]+", " "))
    tokens = F.filter(F.split(t, " "), lambda w: F.length(w) > 1)
    kept = F.filter(tokens, lambda w: ~F.array_contains(_words_literal(STOP_WORDS), w))
    fallback = _first_longest(tokens)
    chosen = F.when(F.size(kept) > 0, kept).when(F.length(fallback) > 0, F.array(fallback)).otherwise(F.array().cast("array<string>"))
    return _first_longest(F.transform(chosen, _singular))


# A backslash and what it escapes: any character, or a number that names one.
_ESCAPE = r"\\(?:[^xuUN]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U(?:0010|000[0-9a-fA-F])[0-9a-fA-F]{4})"
# A quoted Python string without a raw line break.
_SQ = r"'(?:[^'\\\n\r]++|" + _ESCAPE + ")*+'"
_DQ = r'"(?:[^"\\\n\r]++|' + _ESCAPE + ')*+"'
_STRING = "(?:" + _SQ + "|" + _DQ + ")"
_SP = r"[ \t\f\n\r]*"
# Strings in a row are one element.
_ELEM = "(?:" + _STRING + "(?:" + _SP + _STRING + ")*+)"
_IN_A_ROW = "['\"]" + _SP + "['\"]"
LIST_LITERAL = "^" + _SP + r"\[(?:" + _SP + _ELEM + _SP + ",)*+" + _SP + "(?:" + _ELEM + _SP + r")?\]" + _SP + "$"
TUPLE_LITERAL = ("^" + _SP + r"\(" + _SP + "(?:(?:" + _ELEM + _SP + "," + _SP + ")++(?:" + _ELEM + _SP + ")?)?"
                 + r"\)" + _SP + "$")

# What simple escapes of Python strings stand for; others that name no number keep their backslash.
_ESCAPED = {"\\": "\\", "'": "'", '"': '"', "n": "\n", "t": "\t", "r": "\r", "a": "\x07", "b": "\x08", "f": "\x0c",
            "v": "\x0b", "\n": ""}
# One escape, with up to three octal digits.
_ANY_ESCAPE = r"\\(?:x..|u.{4}|U.{8}|[0-7]{1,3}|[\s\S])"


def _character(escape: Column) -> Column:
    """What one escape stands for. Halves of a surrogate pair are no characters and become U+FFFD."""
    digits = F.substr(escape, F.lit(3))
    number = F.lpad(F.when(escape.rlike(r"^\\[0-7]"), F.conv(F.substr(escape, F.lit(2)), 8, 16)).otherwise(digits), 8, "0")
    result = F.when(escape.rlike(r"^\\[xuU0-7]"), F.when(number.rlike("^0000[dD][89a-fA-F]"), "\ufffd").otherwise(
        F.decode(F.unhex(number), "UTF-32")))
    for letter, value in _ESCAPED.items():
        result = result.when(escape == "\\" + letter, value)
    return result.otherwise(escape)


def _value(string: Column) -> Column:
    """The text that a quoted string stands for."""
    body = string.substr(F.lit(2), F.length(string) - 2)
    resolved = F.array_join(F.zip_with(
        F.split(body, _ANY_ESCAPE, -1), F.regexp_extract_all(body, F.lit(_ANY_ESCAPE), F.lit(0)),
        lambda text, escape: F.concat(text, F.coalesce(_character(escape), F.lit("")))), "")
    return F.when(body.contains("\\"), resolved).otherwise(body)


def literal_elements(c: Column) -> Column:
    """Raw string elements of a flat list or tuple literal, else null.

    Accepts Python syntax with either quote style, backslash escapes, strings
    in a row and a trailing comma; anything else (plain comma text, broken
    literals or escapes, a bare quoted string) gives null.
    """
    opening = F.regexp_extract(c, r"^[ \t\f\n\r]*([\[(])", 1)
    is_literal = (F.when(opening == "[", c.rlike(LIST_LITERAL))
                  .when(opening == "(", c.rlike(TUPLE_LITERAL)).otherwise(F.lit(False)))
    strings = lambda text: F.regexp_extract_all(text, F.lit(f"({_STRING})"), 1)
    joined = F.transform(F.regexp_extract_all(c, F.lit(f"({_ELEM})"), 1),
                         lambda element: F.array_join(F.transform(strings(element), _value), ""))
    return F.when(is_literal, F.when(c.rlike(_IN_A_ROW), joined).otherwise(F.transform(strings(c), _value)))


def parse_list_literal(c: Column) -> Column:
    """Cleaned terms of a list literal column, as ``array<string>``.

    A flat list or tuple literal of quoted strings (see
    :func:`literal_elements`) gives its elements, each cleaned with
    :func:`clean_term` and kept when longer than 2 characters, in order with
    repeats. Null gives ``[]``. Any other text gives one element: the whole
    text cleaned, with no length test.
    """
    return terms_from_elements(c, literal_elements(c))


def terms_from_elements(text: Column, elements: Column) -> Column:
    """Cleaned terms from a list text and its literal elements (null when not a literal)."""
    cleaned = F.filter(F.transform(elements, clean_term), lambda e: F.length(e) > 2)
    return (F.when(text.isNull(), F.array().cast("array<string>"))
            .when(elements.isNotNull(), cleaned)
            .otherwise(F.array(clean_term(text))))


def count_list_items(c: Column) -> Column:
    """Entries of an ingredient text, counted without parsing.

    Null gives null. Text that, stripped, is wrapped in ``[...]`` gives 0 when
    only white space is inside and otherwise its commas + 1 (commas inside
    quotes included). Other text gives its non-blank comma-separated pieces.
    """
    s = py_strip(c)
    bracketed = s.startswith("[") & s.endswith("]") & (F.length(s) >= 2)
    inner_blank = py_strip(s.substr(F.lit(2), F.length(s) - 2)) == ""
    commas = F.size(F.split(s, ",")) - 1
    pieces = F.size(F.filter(F.split(c, ","), lambda p: py_strip(p) != ""))
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(bracketed & inner_blank, F.lit(0).cast("bigint"))
            .when(bracketed, (commas + 1).cast("bigint"))
            .otherwise(pieces.cast("bigint")))


def split_tokens(c: Column) -> Column:
    """Raw tokens of an ingredient text by the simple comma-or-pipe split.

    Each piece is lower-cased and stripped; empty pieces are dropped; quotes
    and brackets stay part of the pieces.
    """
    return F.filter(F.transform(F.split(c, "[,|]"), lambda p: py_strip(F.lower(p))), lambda p: p != "")
