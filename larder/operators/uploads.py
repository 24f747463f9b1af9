"""Recipe uploads from a spreadsheet export: validation, quarantine and upsert.

Upload rows arrive as text. Validation is a projection (no shuffle): each row
gets a typed form and the first failing check, then lands in exactly one of
the clean table and the quarantine. The upsert keeps the latest valid upload
per recipe (a partially combined ``max_by``) and merges it into the catalogue
with one full outer join on the recipe key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import py_strip
from larder.sources.tables import standardize_columns

# Cell texts (after trimming) that mean "no value" in the upload sheet.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "None", "NaN", "nan"]

COUNT_COLUMNS = ["minutes", "n_steps", "n_ingredients"]
DIGITS = r"^[0-9]+$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def missing_to_null(c: Column) -> Column:
    """The trimmed text, or null when it is one of :data:`MISSING_TOKENS`."""
    s = py_strip(c)
    return F.when(~s.isin(MISSING_TOKENS), s)


def _whole_number(c: Column) -> Column:
    """Digits-only text as a bigint; null if it does not fit."""
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def validated_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads with typed values and ``reason``, the first failing check or null.

    Checks in order: ``bad_recipe_id`` (missing, not all digits, or beyond the
    64-bit range), then ``bad_minutes``, ``bad_n_steps``, ``bad_n_ingredients``
    (present but not all digits).
    """
    u = standardize_columns(uploads)
    rid_text = missing_to_null(F.col("recipe_id"))
    rid = _whole_number(rid_text)
    typed = {c: missing_to_null(F.col(c)) for c in COUNT_COLUMNS}
    reason = F.when(rid.isNull(), F.lit("bad_recipe_id"))
    for c in COUNT_COLUMNS:
        reason = reason.when(typed[c].isNotNull() & _whole_number(typed[c]).isNull(), F.lit("bad_" + c))
    submitted = missing_to_null(F.col("submitted"))
    day = F.when(submitted.rlike(ISO_DAY), submitted.try_cast("date"))
    return u.select(
        "upload_id", F.col("recipe_id").alias("recipe_id_text"), rid.alias("recipe_id"),
        missing_to_null(F.col("recipe_name")).alias("recipe_name"),
        *[_whole_number(typed[c]).alias(c) for c in COUNT_COLUMNS],
        missing_to_null(F.col("ingredients")).alias("ingredients"),
        day.alias("submitted"), F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
        reason.alias("reason"))


CLEAN_COLUMNS = ["upload_id", "recipe_id", "recipe_name", "minutes", "n_steps", "n_ingredients", "ingredients",
                 "submitted", "uploaded_at"]


def clean_uploads(validated: DataFrame) -> DataFrame:
    """Valid uploads, typed."""
    return validated.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def upload_rejects(validated: DataFrame) -> DataFrame:
    """Invalid uploads: ``(upload_id, recipe_id_text, reason)``."""
    return validated.filter(F.col("reason").isNotNull()).select("upload_id", "recipe_id_text", "reason")


def latest_uploads(clean: DataFrame) -> DataFrame:
    """The winning upload per recipe: largest ``uploaded_at``, then ``upload_id``."""
    order = F.struct("uploaded_at", "upload_id")
    return (clean.groupBy("recipe_id").agg(F.max_by(F.struct(*CLEAN_COLUMNS), order).alias("w"))
            .select("w.*"))


RECIPE_COLUMNS = ["id", "name", "minutes", "contributor_id", "submitted", "tags", "nutrition", "n_steps", "steps",
                  "description", "ingredients", "n_ingredients"]


def values_of_upload(alias: str) -> dict[str, Column]:
    """The recipe columns that an upload sets, from the clean upload table of that alias."""
    names = {"name": "recipe_name"} | {c: c for c in ("minutes", "n_steps", "n_ingredients", "ingredients")}
    return ({column: F.col(f"{alias}.{source}") for column, source in names.items()}
            | {"submitted": F.date_format(F.col(f"{alias}.submitted"), "yyyy-MM-dd")})


def upsert_recipes(recipes: DataFrame, clean: DataFrame) -> DataFrame:
    """Recipes merged with the latest valid upload of each recipe id.

    Copies of a recipe collapse to one row. A recipe with a winning upload
    takes each upload value that is not null (``recipe_name`` as ``name``,
    ``submitted`` as ``YYYY-MM-DD`` text) and keeps its own otherwise; a new id
    becomes a row with only the upload's values. ``source`` says ``updated``,
    ``inserted`` or ``unchanged``. The result depends only on its inputs, so
    re-running it gives the same table.
    """
    base = recipes.dropDuplicates(["id"]).alias("r")
    win = latest_uploads(clean).alias("u")
    joined = base.join(win, F.col("r.id") == F.col("u.recipe_id"), "full_outer")
    has_recipe = F.col("r.id").isNotNull()
    has_upload = F.col("u.recipe_id").isNotNull()
    upload_values = values_of_upload("u")
    types = dict(recipes.dtypes)
    out = []
    for c in RECIPE_COLUMNS:
        own = F.col(f"r.{c}")
        if c == "id":
            value = F.coalesce(own, F.col("u.recipe_id"))
        elif c in upload_values:
            value = F.coalesce(upload_values[c].cast(types[c]), own)
        else:
            value = own
        out.append(value.cast(types[c]).alias(c))
    source = (F.when(has_recipe & has_upload, "updated").when(has_upload, "inserted").otherwise("unchanged"))
    return joined.select(*out, source.alias("source"))
