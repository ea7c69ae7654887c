"""Keyed upsert of a table snapshot: update matches, insert the rest, delete nothing.

Parquet has no MERGE, so the next snapshot is computed from the current one and
the incoming rows with one join on the key. Presence flags, not
`coalesce`, decide which side a value comes from, so an update can set a value
back to null. Matched rows keep their id; new rows get fresh ids above the largest
one in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import stamp
from starmart.operators.ids import assign_ids

TOUCH_CHANGED = "changed"
TOUCH_ALWAYS = "always"


def upsert(target: DataFrame, source: DataFrame, keys, attrs, id_col: str, batch_ts,
           touch: str = TOUCH_CHANGED, id_order=None, stamp_col: str | None = "load_dttm",
           last_id: int | None = None, match_by=None, long_rows: bool = False) -> DataFrame:
    """Next snapshot of `target` after merging `source` (one row per key) into it.

    A matched row takes the source's attributes and keeps its id. Its stamp moves
    to `batch_ts` when an attribute differs, nulls compared as values
    (touch='changed'), or on every match (touch='always'). New keys get ids in the
    order of `id_order` (default: the key), starting above `last_id` (default: the largest existing id).
    Adds a boolean `_restamped` column: True for rows inserted or restamped.

    Long keys are better compared by a digest: `match_by` is an expression over the key
    columns that stands for them in the joins, and is null if one of them is.

    Existing rows come from one left join of the target with the source; new keys
    from an anti join that only needs the target's key columns. Only the new rows
    are sorted and numbered, and no join is evaluated twice.

    With `long_rows` new keys are numbered apart from their rows, so that each row is shuffled only once. This
    pays if rows are much longer than their key. Keys must not be null then, and `match_by` isn't used.
    """
    if touch not in (TOUCH_CHANGED, TOUCH_ALWAYS):
        raise ValueError(f"touch must be {TOUCH_CHANGED!r} or {TOUCH_ALWAYS!r}")
    keys, attrs = list(keys), list(attrs)
    t_cols = [id_col] + attrs + ([stamp_col] if stamp_col else [])
    on, match = (keys, []) if match_by is None else (["_key"], [match_by.alias("_key")])
    t = target.select(*keys, *match, *[F.col(c).alias(f"_t_{c}") for c in t_cols])
    s = source.select(*(match or keys), *[F.col(a).alias(f"_s_{a}") for a in attrs]).withColumn("_in_s", F.lit(True))
    if long_rows:
        order = list(id_order or keys)
        new = source.select(*dict.fromkeys(keys + order)).join(target.select(*keys), keys, "left_anti")
        ids = assign_ids(new, order, "_new_id", last_id or 0, above=target.select(F.col(id_col).alias("_new_id")) if last_id is None else None)
        s = s.join(ids.select(*keys, "_new_id"), keys, "left")
    j = t.join(s, on, "full" if long_rows else "left")
    in_s = F.col("_in_s").isNotNull()
    differs = F.lit(False)
    for a in attrs:
        differs = differs | ~F.col(f"_t_{a}").eqNullSafe(F.col(f"_s_{a}"))
    is_new = F.col("_new_id").isNotNull() if long_rows else F.lit(False)
    touched = in_s & (F.lit(touch == TOUCH_ALWAYS) | differs | is_new)
    own_id = F.coalesce(f"_t_{id_col}", "_new_id") if long_rows else F.col(f"_t_{id_col}")
    cols = [own_id.alias(id_col)] + [F.col(k) for k in keys]
    cols += [F.when(in_s, F.col(f"_s_{a}")).otherwise(F.col(f"_t_{a}")).alias(a) for a in attrs]
    if stamp_col:
        cols.append(F.when(touched, stamp(batch_ts)).otherwise(F.col(f"_t_{stamp_col}")).alias(stamp_col))
    cols.append(touched.alias("_restamped"))
    kept = j.select(*cols)
    if long_rows:
        return kept

    fresh = source.select(*keys, *match, *attrs).join(target.select(*(match or keys)), on, "left_anti").select(*keys, *attrs)
    if stamp_col:
        fresh = fresh.withColumn(stamp_col, stamp(batch_ts))
    fresh = fresh.withColumn("_restamped", F.lit(True))
    numbered = assign_ids(fresh, id_order or keys, id_col, last_id or 0, above=target if last_id is None else None)
    return kept.unionByName(numbered.select(*kept.columns))
