"""Join helpers that stay balanced when one key holds a large share of rows.

Reviews are long-tailed: one recipe can hold a tenth of all rows, or more. A
plain sort-merge join would send all of that key's rows to one task. The
helpers here find such heavy keys from a pre-aggregated count (map-side
combined, so the count itself is skew-free) and spread each heavy key's rows
over several salts, replicating only that key's few dimension rows once per
salt. The fact table is read once. A key is heavy only if it holds more than
``total / target_tasks`` rows, so there are at most ``target_tasks`` heavy
keys and about ``2 * target_tasks`` salts in all: the broadcast list and the
replicated dimension rows are bounded by the task count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_tasks(df: DataFrame) -> int:
    """Shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def heavy_keys(counts: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """``(key, _salts)`` for keys holding more than ``limit = total / tasks`` rows.

    ``counts`` is ``(key, n)``. ``_salts = ceil(n / limit)``, so each salt of a
    heavy key carries about one task's share. Only a key's share of the rows
    counts, whatever their number. The result has fewer than ``tasks`` rows.
    """
    limit = counts.select(F.sum("n")).scalar() / F.lit(float(tasks or target_tasks(counts)))
    return (counts.filter(F.col("n") > limit)
            .select(key, F.ceil(F.col("n") / limit).cast("int").alias("_salts")))


def skew_split_left_join(fact: DataFrame, dim: DataFrame, key: str, heavy: DataFrame,
                         salted: bool = False, keep_salt: bool = False) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)`` with heavy keys spread over salts.

    ``heavy`` is ``(key, _salts)`` from :func:`heavy_keys` (bounded, so it is
    broadcast). Each fact row of a heavy key gets a salt from a hash of its
    own columns (deterministic, so a recomputed task routes its rows the
    same way); that key's dimension rows are repeated once per salt; all
    other rows use salt 0. The join on ``(key, salt)`` then shuffles the
    heavy key's rows over several tasks, and the result has exactly the
    rows of the plain left join. Rows without a key match nothing, so they
    are spread over all tasks. The fact table is scanned once.

    ``keep_salt`` leaves the salt in the result, as ``_salt``. A next join of these
    rows by the same key and heavy keys takes it over (``salted``): the rows then
    stay where they are, and only the dimension is shuffled.
    """
    hot = F.broadcast(heavy.select(key, "_salts"))
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    if not salted:
        spread = F.when(F.col(key).isNull(), F.lit(target_tasks(fact))).otherwise(salts)
        row_salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), spread).cast("int")
        fact = (fact.join(hot, key, "left")
                .withColumn("_salt", F.when(spread > 1, row_salt).otherwise(F.lit(0)))
                .drop("_salts"))
    salted_dim = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
                  .drop("_salts"))
    joined = fact.join(salted_dim, [key, "_salt"], "left")
    return joined if keep_salt else joined.drop("_salt")


def left_join_all_columns(left: DataFrame, right: DataFrame, key: str, heavy: DataFrame, suffix: str = "_r",
                          salted: bool = False) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` with every column of both sides.

    A right column whose name is taken gets ``suffix``, as often as needed; all
    others keep their names. The key appears once, from the left. Heavy keys are
    spread as in :func:`skew_split_left_join`; the ``_salt`` of ``salted`` rows is left out.
    """
    own = [c for c in left.columns if not (salted and c == "_salt")]
    taken, names = set(own) | set(right.columns), {}
    for name in right.columns:
        names[name] = name
        if name != key and name in own:
            while names[name] in taken:
                names[name] += suffix
            taken.add(names[name])
    joined = skew_split_left_join(left, right.withColumnsRenamed(names), key, heavy, salted=salted)
    return joined.select(*[f"`{c}`" for c in [*own, *[new for old, new in names.items() if old != key]]])
