"""Skew-tolerant joins for data in which one key, such as a highly cited paper, has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, lit

from citegraph.functions.columns import aliased_exprs, quote_identifier
from citegraph.runtime.checkpoints import MaterialisedTable, materialise

BROADCAST_SETTING = "spark.citegraph.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

SALT_BUCKET_SETTING = "spark.citegraph.rowsPerLane"
DEFAULT_ROWS_PER_SALT_BUCKET = 50_000
SALT_BUCKETS_PER_TASK = 16

# Per-task build-side limit for a shuffle hash join; larger tables use a sort-merge join, which can spill.
HASH_TABLE_BYTES = 64 * 1024 * 1024

# Hot keys are detected on a sample with about this many rows per full salt bucket. Sampling only affects
# partitioning, not results. Any key outside the top MAX_HOT_KEYS has under 1/MAX_HOT_KEYS of the rows.
SAMPLED_ROWS_PER_SALT_BUCKET = 100
MAX_HOT_KEYS = 20_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or 0 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: MaterialisedTable) -> bool:
    """Return whether `lookup_join` would broadcast this table, avoiding a shuffle of the other side."""
    return table.size_in_bytes <= get_broadcast_threshold(table.frame.sparkSession)


def get_rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return the row count above which a key is salted across several tasks."""
    return int(spark.conf.get(SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET)))


def lookup_join(
    rows: DataFrame,
    table: DataFrame | MaterialisedTable,
    on: str | Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    The table is materialised, and broadcast if it is small. Otherwise the rows of each hot key are salted,
    and the table's rows for that key are replicated to every salt bucket. ``how`` is ``inner``,
    ``left``, ``semi`` or ``anti``. ``key_source`` is an optional DataFrame for hot key detection that has
    the keys of ``rows`` and is cheaper to read, such as ``rows`` before an earlier join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = materialise(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table.frame), keys, how)
    return shuffle_lookup_join(rows, table, keys, how, key_source)


def shuffle_lookup_join(
    rows: DataFrame,
    table: MaterialisedTable,
    keys: list[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-only `lookup_join`, for a table that must not be collected on one machine, such as a whole graph."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strategy = (
        "shuffle_hash"
        if table.size_in_bytes <= num_partitions * HASH_TABLE_BYTES
        else "merge"
    )
    hot_keys = _find_hot_keys(
        rows if key_source is None else key_source,
        keys,
        SALT_BUCKETS_PER_TASK * num_partitions,
    )
    if not hot_keys.rows:
        return rows.join(table.frame.hint(strategy), keys, how)

    # A hash-based salt is deterministic across task retries. It includes the input partition id, so that exact
    # duplicates do not all land in one bucket. Null keys never match, so they can go to any bucket.
    has_null_key = " OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys)
    hashable_cols = ", ".join(
        quote_identifier(name) for name, dtype in rows.dtypes if "map<" not in dtype
    )
    num_buckets = f"coalesce(_lanes, IF({has_null_key}, {SALT_BUCKETS_PER_TASK * num_partitions}, 1))"
    row_salt = expr(
        f"pmod(xxhash64(spark_partition_id(), {hashable_cols}), {num_buckets})"
    )
    all_salts = expr("explode(sequence(0, coalesce(_lanes, 1) - 1))")
    salted, replicated = (
        side.join(broadcast(hot_keys.frame), keys, "left")
        .withColumn("_lane", salt)
        .drop("_lanes")
        for side, salt in ((rows, row_salt), (table.frame, all_salts))
    )
    return salted.join(replicated.hint(strategy), [*keys, "_lane"], how).drop("_lane")


def join_edge_endpoints(
    edges: DataFrame,
    table: DataFrame | MaterialisedTable,
    how: str = "inner",
    *,
    by: Sequence[str] = (),
    key: str = "id",
    ends: tuple[str, str] = ("source", "target"),
) -> DataFrame:
    """Join ``table`` to both endpoints of each edge, adding each value column ``x`` as ``source_x`` and ``target_x``."""
    table = materialise(table)
    value_cols = [name for name in table.frame.columns if name not in (*by, key)]
    joined = edges
    for prefix, endpoint in zip(("source", "target"), ends):
        renamed = table.select(
            *by,
            f"{key} AS {endpoint}",
            *(f"{name} AS {prefix}_{name}" for name in value_cols),
        )
        joined = lookup_join(joined, renamed, [*by, endpoint], how, key_source=edges)
    return joined


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each row's group, or over the whole table if ``by`` is empty.

    Unlike a window function, this never shuffles a whole group to one task. ``rows`` is read twice, so it
    should be materialised or cheap to recompute. Rows with a null group key are dropped.
    """
    return join_group_aggregates(
        rows, rows.groupBy(*by).agg(*aliased_exprs(**aggregates)), by
    )


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame | MaterialisedTable, by: Sequence[str]
) -> DataFrame:
    """Join a table with one row per group. If ``by`` is empty, its single row is added as literal columns."""
    if by:
        return lookup_join(rows, aggregates, by)
    aggregates = (
        aggregates.frame if isinstance(aggregates, MaterialisedTable) else aggregates
    )
    values = aggregates.first() or dict.fromkeys(aggregates.columns)
    return rows.withColumns(
        {f.name: lit(values[f.name]).cast(f.dataType) for f in aggregates.schema}
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, as a balanced tree to keep query plan analysis fast for long lists."""
    if len(tables) == 1:
        return tables[0]
    mid = len(tables) // 2
    return union_all(tables[:mid]).unionByName(union_all(tables[mid:]))


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_buckets: int
) -> MaterialisedTable:
    """Return up to `MAX_HOT_KEYS` keys that exceed one salt bucket, with the number of buckets each needs."""
    rows_per_bucket = get_rows_per_salt_bucket(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_bucket)
    counts = rows.select(*keys).sample(fraction=fraction, seed=0).groupBy(*keys).count()
    hot_keys = (
        counts.where(f"count > {fraction * rows_per_bucket}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    # Fill buckets to a quarter of capacity, since several may hash to the same partition.
    num_buckets = f"least(ceil(4 * count / {fraction * rows_per_bucket}D), {max_buckets}) AS _lanes"
    return materialise(hot_keys.selectExpr(*map(quote_identifier, keys), num_buckets))
