"""Keyed aggregates, filters, joins, sorts and partition placement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lumberyard.functions.text import split_tokens


# ---------------------------------------------------------------- token counts

def tokens(df: DataFrame, text_col: str, pattern: str, alias: str = "word") -> DataFrame:
    """One row per token of ``text_col`` split on ``pattern`` (trailing empties dropped)."""
    return df.select(F.explode(split_tokens(F.col(text_col), pattern)).alias(alias))


def token_count(df: DataFrame, text_col: str, pattern: str, alias: str = "word") -> DataFrame:
    """Occurrences of each distinct token; partial counts are combined before the shuffle."""
    return tokens(df, text_col, pattern, alias).groupBy(alias).agg(F.count(F.lit(1)).alias("count"))


def positioned_tokens(df: DataFrame, text_col: str, pattern: str, keep: list[str],
                      token_alias: str = "token") -> DataFrame:
    """``keep`` columns plus ``pos`` (0-based) and the token, one row per token."""
    return df.select(*keep, F.posexplode(split_tokens(F.col(text_col), pattern))
                     .alias("pos", token_alias)).withColumn("pos", F.col("pos").cast("int"))


def pick_tokens(df: DataFrame, text_col: str, positions: list[int], keep: list[str]) -> DataFrame:
    """One row per chosen token position that exists."""
    parts = split_tokens(F.col(text_col), " ")
    picked = F.array(*[F.struct(F.lit(p).cast("int").alias("pos"), F.get(parts, p).alias("token"))
                       for p in positions])
    return (df.select(*keep, F.inline(picked))
            .where(F.col("token").isNotNull()))


# ---------------------------------------------------------------- rekeying

def rekey(df: DataFrame, keys: dict[str, Column], values: dict[str, Column] | None = None,
          constant: str | None = None) -> DataFrame:
    """Choose and rename key and value fields; optionally attach a constant 1 column."""
    cols = [c.alias(n) for n, c in keys.items()] + [c.alias(n) for n, c in (values or {}).items()]
    if constant:
        cols.append(F.lit(1).cast("long").alias(constant))
    return df.select(*cols)


# ---------------------------------------------------------------- per-key aggregates

def sum_by_keys(df: DataFrame, keys: list[str], value: str | None = None, alias: str = "total") -> DataFrame:
    """Sum of ``value`` per composite key (a count when ``value`` is None)."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(*keys).agg(agg.alias(alias))


def truncated_avg_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Integer mean (sum div count, truncated toward zero), returned as float."""
    v = F.col(value)
    return df.groupBy(key).agg(
        F.sum(v).cast("long").alias("_s"), F.count(v).alias("_n")
    ).select(key, F.when(F.col("_n") > 0, F.expr("_s div _n")).cast("float").alias("avg_score"))


def max_by_key(df: DataFrame, key: str, value: str, zero: int = 0, alias: str = "max_score") -> DataFrame:
    """Largest value per key, never below ``zero``."""
    return df.groupBy(key).agg(F.greatest(F.max(value), F.lit(zero)).cast("int").alias(alias))


def first_by_key(df: DataFrame, key: str, value: str, order: list[str], id_col: str) -> DataFrame:
    """Value of the earliest row per key (order columns, then id, ascending)."""
    pick = F.min_by(F.struct(F.col(value).alias("v"), F.col(id_col).alias("i")),
                    F.struct(*[F.col(c) for c in order], F.col(id_col)))
    return (df.where(F.col(value).isNotNull()).groupBy(key).agg(pick.alias("_p"))
            .select(key, F.col("_p.v").alias("first_score"), F.col("_p.i").alias("first_record_id")))


def last_by_key(df: DataFrame, key: str, value: str, order: list[str], id_col: str) -> DataFrame:
    """Value of the latest row per key; later rows overwrite earlier ones."""
    pick = F.max_by(F.struct(F.col(value).alias("v"), F.col(id_col).alias("i")),
                    F.struct(*[F.col(c) for c in order], F.col(id_col)))
    return (df.where(F.col(value).isNotNull()).groupBy(key).agg(pick.alias("_p"))
            .select(key, F.col("_p.v").alias("last_score"), F.col("_p.i").alias("last_record_id")))


def _expand_counted(counted: Column) -> Column:
    """``[(v, n), ...]`` sorted by v -> ``[v]*n + ...`` as one flat array."""
    return F.flatten(F.transform(counted, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))


def collect_sorted_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """All non-null values per key in ascending order with duplicates, and row count.

    Values are counted per (key, value) first, so the shuffle carries one row per
    distinct value instead of one per input row; the list is expanded at the end."""
    per_value = (df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows")))
    return (per_value.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(),
                                                    F.struct(F.col(value).alias("v"),
                                                             F.col("_rows").alias("n"))))).alias("_c"),
                 F.sum("_rows").alias("n"))
            .select(key, _expand_counted(F.col("_c")).alias("scores"), F.col("n").cast("long")))


def group_by_prefix(records: DataFrame, arr: str, width: int = 2) -> DataFrame:
    """Group array records by their first ``width`` elements joined by ``|``.

    ``elements``: every element of every record in the group, ascending, duplicates
    kept; ``n``: records per group.  Element counts are pre-aggregated per
    (prefix, element) before the list is built."""
    rec = records.where(F.col(arr).isNotNull()
                        & F.forall(F.col(arr), lambda x: x.isNotNull()))
    with_prefix = rec.select(F.array_join(F.slice(F.col(arr), 1, width), "|").alias("prefix"),
                             F.col(arr).alias("_a"))
    per_elem = (with_prefix.select("prefix", F.explode("_a").alias("v"))
                .groupBy("prefix", "v").agg(F.count(F.lit(1)).alias("n")))
    n_records = with_prefix.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    elems = (per_elem.groupBy("prefix")
             .agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("_c"))
             .select("prefix", _expand_counted(F.col("_c")).alias("elements")))
    return elems.join(n_records, "prefix").select("prefix", "elements", "n")


def null_skipping_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of non-null values per key; NaN (not null) for a key with none."""
    return df.groupBy(key).agg(F.coalesce(F.avg(value), F.lit(float("nan"))).alias("avg_score"))


# ---------------------------------------------------------------- rows, filters, placement

def observed_sum(df: DataFrame, value: str, name: str = "score_total",
                 obs: Observation | None = None) -> tuple[DataFrame, Observation]:
    """Pass rows through; the returned observation holds ``sum(value)`` once they are produced."""
    obs = obs or Observation(name)
    return df.observe(obs, F.sum(value).cast("long").alias(name)), obs


def place_by_rule(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Rows moved so that partition ``pmod(rule, n)`` holds them."""
    return df.repartitionById(n, F.pmod(rule, F.lit(n)).cast("int"))


def partition_profile(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Rows per partition id after placing rows by ``rule`` over ``n`` partitions.

    Only the rule's value is moved (the profile needs no other column), so the
    placement shuffle stays small; the counts are those of the full placement."""
    placed = place_by_rule(df.select(rule.alias("_rule")), n, F.col("_rule"))
    return (placed.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))


def assign_bucket(df: DataFrame, id_col: str, n: int = 10) -> DataFrame:
    """Repeatable bucket ``0..n-1`` from a 64-bit hash of the id (same on every run)."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(id_col)), F.lit(n)).cast("int"))


def preview(df: DataFrame, order: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order`` plus the table's row count on each row.

    ``orderBy().limit()`` runs as a per-task top-n; the count is a scalar subquery."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.orderBy(order).limit(n).withColumn("total_rows", total)


# ---------------------------------------------------------------- joins

def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer equi-join; duplicate keys multiply and null keys never match."""
    return left.join(right, left[left_key] == right[right_key], "left")


def per_key_counts_and_types(events: DataFrame, key: str, kind: str) -> DataFrame:
    """Rows per key and the ascending distinct non-null kinds, in one aggregation."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("events"),
                                   F.sort_array(F.collect_set(kind)).alias("event_types"))
