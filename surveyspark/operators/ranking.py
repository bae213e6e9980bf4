"""Exact ``ntile`` / rank within groups without funnelling a group through one task.

``Window.partitionBy(year).orderBy(x)`` sends a whole year to a single task (and a global
``Window.orderBy`` sends everything to one partition). For a few low-cardinality groups holding
billions of rows that does not scale. Here instead:

1. ``repartitionByRange`` on (group..., order...) - Spark samples the composite key, so even a
   value shared by a third of the rows is split across partitions by the tie-break columns;
2. ``sortWithinPartitions`` on the same key, and in the same task ``monotonically_increasing_id``
   records (partition index, position in partition) as stored columns;
3. the rows are written once as a table in the shared folder (``spark.checkpoint.dir``): this
   cuts the lineage, survives executor loss, and makes the ids plain data, so re-reading the
   table with any file split layout gives the same answer;
4. a tiny table of row counts per (partition, group) gives each partition's offset inside its
   group; it has at most ``partitions + groups`` rows and is broadcast (its size is checked);
5. global 0-based rank = offset + position - first position of the group in the partition, and
   the ntile bucket follows from rank and the group's row count exactly like SQL ``NTILE``
   (earlier buckets take the extra rows).

Order columns must make the order total (unique within a group) for a deterministic result.
Rows with a NULL order value get NULL buckets and no rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Workspace
from .quantiles import value_bucket

_POS_MASK = (1 << 33) - 1
# the per-(partition, group) offsets table is broadcast only below this many rows
MAX_BROADCAST_ROWS = 1_000_000


def _file_count(spark, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getFileCount())


def ntile_bucket(rank0: Column, n: Column, k: int) -> Column:
    """SQL NTILE(k) bucket for 0-based rank ``rank0`` among ``n`` rows."""
    q = F.floor(n / k)
    m = n % k
    big = m * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1) \
        .otherwise(m + F.floor((rank0 - big) / q) + 1).cast("int")


def _running_count(column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``_seen``: in how many earlier rows of the task ``column`` is true."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            flags = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.cumsum(flags) - flags + seen
            seen += int(flags.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], [*batch.schema.names, "_seen"])
    return count


def rank_within(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str | Column],
                tiles: Mapping[str, int] | None = None, rank_col: str | None = "_rank",
                count_col: str | None = "_n", num_partitions: int | None = None,
                max_groups: int | None = None, counted: str | None = None, only_order: Sequence[str] = (),
                scan: tuple[Callable, Sequence[T.StructField]] | None = None) -> DataFrame:
    """Add exact per-group 0-based rank, group size and NTILE columns.

    ``order_cols`` may be names or ascending/descending Column sort expressions. ``max_groups``
    is an upper bound on the number of distinct ``partition_cols`` values, when known. ``counted``
    names a boolean column without nulls: ``_before`` tells how many rows that have it come earlier in
    the group, ``_total`` how many the group has. Columns in ``only_order`` are dropped once the rows are in order.
    ``scan`` is a function over the ordered Arrow batches of a task, for use with ``counted``, and the columns that it
    adds at the end; it keeps every row in its place. It also sees ``_known``, false for rows without an order value.
    """
    spark = df.sparkSession
    tiles = dict(tiles or {})
    part = list(partition_cols)
    returned = [c for c in df.columns if c not in only_order] + [f.name for f in (scan[1] if scan else [])]
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    order_names = [c for c in order_cols if isinstance(c, str)]
    not_null = F.lit(True)
    for c in order_names:
        not_null = not_null & F.col(c).isNotNull()
    if order_names:
        # rows without an order value form groups of their own, so the input is read only once
        part = [*part, "_known"]
        df = df.withColumn("_known", not_null)
        max_groups = max_groups and 2 * max_groups
    sort_key = [F.col(c) for c in part] + order_exprs
    ranged = df.repartitionByRange(num_partitions, *sort_key) if num_partitions \
        else df.repartitionByRange(*sort_key)
    ranged = ranged.sortWithinPartitions(*sort_key).withColumn("_mid", F.monotonically_increasing_id()).drop(*only_order)
    if counted:
        count = _running_count(counted)
        see, fields = scan or (iter, [])
        ranged = ranged.mapInArrow(lambda batches: see(count(batches)), T.StructType(
            [*ranged.schema, T.StructField("_seen", T.LongType()), *fields]))
    path = Workspace(spark).folder()
    ranged.write.mode("append").parquet(path)
    ids = spark.read.parquet(path)
    ids = ids.withColumn("_pid", F.shiftright("_mid", 33)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))).drop("_mid")
    more = [F.count_if(counted).alias("_hits"), F.min("_seen").alias("_first_seen")] if counted else []
    stats = ids.groupBy("_pid", *part).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"), *more)
    grp = Window.partitionBy(*part) if part else Window.partitionBy()
    earlier = grp.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))) \
        .withColumn("_grp_n", F.sum("_cnt").over(grp)).drop("_cnt")
    if counted:
        stats = stats.withColumns({"_hits_off": F.coalesce(F.sum("_hits").over(earlier), F.lit(0)) - F.col("_first_seen"),
                                   "_grp_hits": F.sum("_hits").over(grp)})
    # the offsets table has one row per (partition, group) pair: at most files + groups - 1 rows.
    # With a caller-stated bound on the number of groups it is broadcast; otherwise AQE picks the
    # join from the measured size at run time.
    n_files = _file_count(spark, path)
    small = max_groups is not None and n_files + max_groups <= MAX_BROADCAST_ROWS
    right = F.broadcast(stats) if small else stats
    cond = [ids["_pid"] == right["_pid"]] + [ids[c].eqNullSafe(right[c]) for c in part]
    joined = ids.join(right, cond, "inner").select(
        ids["*"], right["_off"], right["_first"], right["_grp_n"],
        *([right["_hits_off"], right["_grp_hits"]] if counted else []))
    rank0 = F.col("_off") + F.col("_pos") - F.col("_first")
    out = joined.withColumn("_r0", rank0)
    ranks = {name: ntile_bucket(F.col("_r0"), F.col("_grp_n"), k) for name, k in tiles.items()}
    if rank_col:
        ranks[rank_col] = F.col("_r0")
    if count_col:
        ranks[count_col] = F.col("_grp_n")
    if counted:
        ranks |= {"_before": F.col("_hits_off") + F.col("_seen"), "_total": F.col("_grp_hits")}
    if order_names:
        ranks = {name: F.when(F.col("_known"), value) for name, value in ranks.items()}
    return out.select(*[c for c in returned if c not in ranks], *[value.alias(name) for name, value in ranks.items()])


def tiles_within(df: DataFrame, partition_cols: Sequence[str], value: str, ties: Sequence[str], k: int,
                 tile_col: str) -> DataFrame:
    """``df`` with the SQL ``NTILE(k)`` of each row by (``value``, ``ties``) within its group, null without an order value.

    Only the first row of each tile has to be known. Counts in narrow buckets of ``value`` (a number) tell which
    buckets hold these rows; only rows of these buckets are put in order. ``df`` is read several times.
    """
    part, order = list(partition_cols), [value, *ties]
    known = F.lit(True)
    for c in order:
        known = known & F.col(c).isNotNull()
    same = lambda a, b, names: [a[c].eqNullSafe(b[f"_of_{c}"]) for c in names]
    rows = df.where(known).select(*part, *order, value_bucket(F.col(value).cast("double")).alias("_bucket"))
    group = Window.partitionBy(*part)
    n, before = F.col("_n"), F.col("_before")
    first_rows = F.array(*[F.floor(n / k) * j + F.least(F.lit(j), n % k) for j in range(1, k)])
    starts = rows.groupBy(*part, "_bucket").agg(F.count("*").alias("_in")).withColumns({
        "_n": F.sum("_in").over(group),
        "_before": F.sum("_in").over(group.orderBy("_bucket")) - F.col("_in")}).select(
            *[F.col(c).alias(f"_of_{c}") for c in [*part, "_bucket"]],
            F.filter(first_rows, lambda at: (at >= before) & (at < before + F.col("_in"))).alias("_ats"), "_before") \
        .where(F.size("_ats") > 0)
    # at most k - 1 buckets for each group
    held = rows.join(F.broadcast(starts), same(rows, starts, [*part, "_bucket"])).select(*rows.columns, "_ats", "_before")
    ranked = rank_within(held, [*part, "_bucket"], order, count_col=None)
    cuts = ranked.where(F.array_contains("_ats", F.col("_rank") + before)) \
        .groupBy(*[F.col(c).alias(f"_of_{c}") for c in part]).agg(F.collect_list(F.struct(*order)).alias("_cuts"))
    tile = F.lit(1)
    for j in range(k - 1):
        cut = F.get("_cuts", F.lit(j))
        tile = tile + F.when((cut[value] < F.col(value)) | ((cut[value] == F.col(value)) & (cut <= F.struct(*order))), 1).otherwise(0)
    return df.join(F.broadcast(cuts), same(df, cuts, part), "left") \
        .select(*[c for c in df.columns if c != tile_col], F.when(known, tile).cast("int").alias(tile_col))


def value_at_ranks(ranked: DataFrame, partition_cols: Sequence[str], value_col: str,
                   probs: Sequence[float], rank_col: str = "_rank", count_col: str = "_n",
                   prob_col: str = "p", out_col: str = "q") -> DataFrame:
    """Exact type-7 quantiles (linear interpolation at 0-based position (n-1)p) per group, read
    off a frame ranked by ``value_col`` - no per-group value map is built.

    Only the 2 rows around each requested position are touched: the positions form a table of
    groups x probs rows that the ranked rows are semi-joined with.
    """
    part = list(partition_cols)
    sizes = ranked.groupBy(*part).agg(F.max(count_col).alias("_n"))
    pos = sizes.withColumn(prob_col, F.explode(F.array(*[F.lit(float(p)) for p in probs]))) \
        .withColumn("_h", (F.col("_n") - 1) * F.col(prob_col)) \
        .withColumn("_lo", F.floor("_h").cast("long")).withColumn("_hi", F.ceil("_h").cast("long"))
    need = pos.select(*part, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_at"))
    need = need.distinct()
    # one row per (group, position) wanted: AQE broadcasts it when it is small, and the
    # semi-join key includes the position, so a large group spreads over many tasks
    vals = ranked.select(*part, F.col(rank_col).alias("_at"), F.col(value_col).alias("_v"))
    vals = vals.join(need, [vals[c].eqNullSafe(need[c]) for c in part] + [vals["_at"] == need["_at"]],
                     "left_semi")
    lo = vals.select(*[F.col(c).alias(f"_lo_{c}") for c in part], F.col("_at").alias("_lo"),
                     F.col("_v").alias("_vlo"))
    hi = vals.select(*[F.col(c).alias(f"_hi_{c}") for c in part], F.col("_at").alias("_hi"),
                     F.col("_v").alias("_vhi"))
    res = pos.join(lo, [pos[c].eqNullSafe(lo[f"_lo_{c}"]) for c in part] + [pos["_lo"] == lo["_lo"]], "left") \
        .drop(lo["_lo"])
    res = res.join(hi, [res[c].eqNullSafe(hi[f"_hi_{c}"]) for c in part] + [res["_hi"] == hi["_hi"]], "left") \
        .drop(hi["_hi"])
    return res.select(*part, prob_col,
                      (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
                      .alias(out_col))
