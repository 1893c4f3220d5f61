"""Table changes as pure functions from the current table to the next one.

Update, delete, upsert, conditional merge and type 2 history are expressed as joins and
column expressions, so they run wherever the table is read from and the caller decides
how to store the result (see ``tablewright.tables.snapshots``).

Matched target rows are found with a left join from the target (so adaptive execution
can split a target key that holds many rows) and new rows with an anti join against the
target's distinct keys; matches are told apart by a literal marker, never by key
nullness. Duplicate source keys are detected with a grouped count per key joined
back to the source, and a violation fails the job from inside a filter, so column
pruning cannot drop the check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cols = Callable[[str], Column]


def _assert(cond: Column, message: str) -> Column:
    """A filter predicate that is true, or fails the job where ``cond`` holds."""
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(F.lit(True))


def with_key_counts(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Adds the number of rows sharing each row's key; rows with a NULL key part get 1
    (NULL never equals a key, so such rows never share one).

    Counted with a grouped aggregate (partial counts per task) and joined back on plain
    equality, so a key that holds many rows is never gathered into one window partition
    and the result stays hash-partitioned by the key for the join that follows.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    renamed = counts.select(*[F.col(k).alias(f"__c_{i}") for i, k in enumerate(keys)], F.col(out).alias("__c_n"))
    cond = [df[k] == renamed[f"__c_{i}"] for i, k in enumerate(keys)]
    joined = df.join(renamed, cond, "left")
    return joined.select(*df.columns, F.coalesce(F.col("__c_n"), F.lit(1)).cast("long").alias(out))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Sets columns where ``cond`` is true; right-hand sides see the old row values.

    Results are cast back to each column's type.
    """
    types = dict(df.dtypes)
    hit = F.coalesce(cond, F.lit(False))
    new = {
        name: F.when(hit, expr.cast(types[name])).otherwise(F.col(name))
        for name, expr in assignments.items()
    }
    return df.withColumns(new)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Removes rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    matchable: Column | None = None,
    update_if: Callable[[Cols, Cols], Column] | None = None,
    update: Mapping[str, Callable[[Cols, Cols], Column]] | None = None,
    insert: Mapping[str, Callable[[Cols], Column]] | None = None,
    unique_source: str = "matched",
) -> DataFrame:
    """Conditional merge of ``source`` into ``target`` on equal ``on`` keys.

    * ``matchable``: which target rows may match (default all); others pass unchanged.
    * ``update_if(t, s)``: a matched row is rewritten only where this holds (default
      always); ``t(name)`` and ``s(name)`` address target and source columns.
    * ``update``: target column -> ``f(t, s)`` for a rewritten row; other columns stay.
    * ``insert``: target column -> ``f(s)`` for a source row that matches nothing
      (a NULL source key never matches); missing columns are NULL.
    * ``unique_source``: "matched" fails when several source rows match one target row,
      "always" fails on any repeated source key, "never" skips the check.

    Returns the whole new table with the target's columns and types.
    """
    keys = list(on)
    t_cols = target.columns
    types = dict(target.dtypes)
    s_prefix, t_prefix = "__s_", "__t_"
    src = source.select(
        *[F.col(c).alias(s_prefix + c) for c in source.columns],
        F.lit(True).alias("__in_s"),
    )
    if unique_source != "never":
        src = with_key_counts(src, [s_prefix + k for k in keys], "__n_s")
    else:
        src = src.withColumn("__n_s", F.lit(1))
    if matchable is None:
        matchable = F.lit(True)
    tgt_all = target.withColumn("__matchable", F.coalesce(matchable, F.lit(False)))
    fixed = tgt_all.where(~F.col("__matchable")).select(*t_cols)
    tgt = tgt_all.where(F.col("__matchable")).select(*[F.col(c).alias(t_prefix + c) for c in t_cols])
    if unique_source == "always":
        src = src.where(_assert(F.col("__n_s") > 1, "several source rows share a key"))

    def t(name: str) -> Column:
        return F.col(t_prefix + name)

    def s(name: str) -> Column:
        return F.col(s_prefix + name)

    def on_keys(left_prefix: str, right_prefix: str) -> Column:
        cond = None
        for k in keys:
            c = F.col(left_prefix + k) == F.col(right_prefix + k)
            cond = c if cond is None else cond & c
        return cond

    # Matchable target rows keep their place; each picks up its source row, if any.
    joined = tgt.join(src, on_keys(t_prefix, s_prefix), "left")
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    if unique_source == "matched":
        joined = joined.where(_assert(in_s & (F.col("__n_s") > 1), "several source rows match one target row"))
    rewrite = in_s
    if update_if is not None:
        rewrite = rewrite & F.coalesce(update_if(t, s), F.lit(False))
    update = update or {}
    kept = []
    for c in t_cols:
        value = F.when(rewrite, update[c](t, s).cast(types[c])).otherwise(t(c)) if c in update else t(c)
        kept.append(value.alias(c))
    out = fixed.unionByName(joined.select(*kept))
    if insert:
        # Source rows whose key matches no matchable target row (NULL keys never match).
        target_keys = tgt.select(*[F.col(t_prefix + k).alias("__k_" + k) for k in keys]).distinct()
        new_rows = src.join(target_keys, on_keys(s_prefix, "__k_"), "left_anti")
        inserted = [
            (insert[c](s).cast(types[c]) if c in insert else F.lit(None).cast(types[c])).alias(c) for c in t_cols
        ]
        out = out.unionByName(new_rows.select(*inserted))
    return out


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], unique_source: str = "always") -> DataFrame:
    """Matched target rows take every source value (NULLs included); new keys are inserted;
    other rows stay. Repeated source keys fail the job by default."""
    cols = [c for c in target.columns]
    shared = [c for c in cols if c in source.columns]
    return merge_rows(
        target,
        source,
        keys,
        update={c: (lambda t, s, c=c: s(c)) for c in shared if c not in keys},
        insert={c: (lambda s, c=c: s(c)) for c in shared},
        unique_source=unique_source,
    )


def changed_rows(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], tracked: str, old: str, new: str
) -> DataFrame:
    """Pairs each update with the current rows of its key whose ``tracked`` value differs
    null-safely: (keys..., old value, new value, other update columns)."""
    cur = current.select(*keys, F.col(tracked).alias(old))
    upd = updates.withColumnRenamed(tracked, new)
    return cur.join(upd, list(keys), "inner").where(~F.col(old).eqNullSafe(F.col(new)))


def scd2_apply(
    history: DataFrame,
    updates: DataFrame,
    key: str = "customer_id",
    tracked: str = "address",
    effective: str = "effective_date",
    current: str = "current",
    end: str = "end_date",
) -> tuple[DataFrame, DataFrame]:
    """Applies a batch of updates to a type 2 history; returns (new history, rejected).

    For each update and its key's current rows: an equal tracked value (null-safe, exact)
    changes nothing; an update dated before a current row's known start is rejected;
    otherwise the current rows are closed at the update's date and a new current row is
    added. A key without a current row just gets the new row. Other rows are untouched.
    A key with more than one update fails the job. Validity runs from ``effective`` up to,
    not including, ``end``.
    """
    upd = with_key_counts(updates.select(key, tracked, effective), [key], "__n_u").where(
        _assert(F.col("__n_u") > 1, "a key has more than one update")
    )
    is_current = F.coalesce(F.col(current), F.lit(False))
    rest = history.where(~is_current)
    cur = history.where(is_current).select(*[F.col(c).alias(f"__c_{c}") for c in history.columns])
    ck = F.col(f"__c_{key}")
    # Per key, pre-aggregated so a key with many current rows is never gathered: the
    # latest known start of its current rows and the distinct current values.
    latest = cur.groupBy(ck.alias("__lk")).agg(F.max(f"__c_{effective}").alias("__latest"))
    values = cur.select(ck.alias("__vk"), F.col(f"__c_{tracked}").alias("__vv")).distinct()
    decided = (
        upd.join(latest, F.col(key) == F.col("__lk"), "left")
        .join(values, (F.col(key) == F.col("__vk")) & F.col(tracked).eqNullSafe(F.col("__vv")), "left")
        .select(
            key,
            tracked,
            effective,
            F.col("__vk").isNotNull().alias("__equal"),
            F.coalesce(F.col(effective) < F.col("__latest"), F.lit(False)).alias("__later"),
        )
    )
    status = (
        F.when(F.col("__equal"), F.lit("unchanged"))
        .when(F.col("__later"), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    decided = decided.withColumn("__status", status)
    accepted = decided.where(F.col("__status") == "accepted").select(key, tracked, effective)
    rejected = decided.where(F.col("__status") == "rejected").select(
        key, tracked, effective, F.lit("dated before the current row").alias("reason")
    )
    closing = accepted.select(F.col(key).alias("__ak"), F.col(effective).alias("__close_at"))
    closed = F.col("__ak").isNotNull()
    cur_next = cur.join(closing, ck == F.col("__ak"), "left").select(
        *[
            F.when(closed, F.lit(False)).otherwise(F.col(f"__c_{c}")).alias(c) if c == current
            else F.when(closed, F.col("__close_at")).otherwise(F.col(f"__c_{c}")).alias(c) if c == end
            else F.col(f"__c_{c}").alias(c)
            for c in history.columns
        ]
    )
    types = dict(history.dtypes)
    added = accepted.select(
        *[
            F.col(c).cast(types[c]).alias(c) if c in (key, tracked, effective)
            else F.lit(True).alias(c) if c == current
            else F.lit(None).cast(types[c]).alias(c)
            for c in history.columns
        ]
    )
    return rest.unionByName(cur_next).unionByName(added), rejected
