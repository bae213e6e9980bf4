"""Tables maintained by merges, and snapshots keyed by their request.

A merge rewrites the partitions that its batch touches, reads no others, and changes nothing written before. Then one new
manifest file names the folder of every partition. Readers follow the newest complete manifest, so a merge is visible as a
whole or not at all, and a stop at any moment loses no row. The rows of a current table are those with the greatest order
columns of their key, so merging batches in any split or order, or one batch twice, gives the same table. Partition columns
must be fixed per key (the year and state of a record do not change between landings).

Of what a process has written itself, it deletes the partitions that none of the newest ``KEPT`` manifests names. What
earlier processes left is never deleted here: ``unused_folders`` lists it.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import latest_rows

VERSION = "version"
MANIFESTS = "_manifests"
KEPT = 2  # states of a table that stay readable
FEW = 1000  # rows of one key that burden no task
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# partition folders that this process wrote, by table
_written: dict[str, set[str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _partitions(spark: SparkSession, table_path: str, version: str, depth: int) -> list[str]:
    """Partition folders of a version, relative to it."""
    found = [""]
    for _ in range(depth):
        found = [f"{f}/{d}" for f in found for d in list_dirs(spark, f"{table_path}/{version}{f}") if "=" in d]
    return [f[1:] for f in found]


def _manifests(spark: SparkSession, table_path: str) -> list[int]:
    fs, p = _fs(spark, f"{table_path}/{MANIFESTS}")
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), reverse=True)


def _states(spark: SparkSession, table_path: str, depth: int, most: int) -> list[dict[str, str]]:
    """The newest ``most`` states of a table: version by partition folder. An incomplete manifest doesn't count."""
    out = []
    for number in _manifests(spark, table_path):
        fs, p = _fs(spark, f"{table_path}/{MANIFESTS}/{number}.json")
        stream = fs.open(p)
        try:
            out.append(json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        except json.JSONDecodeError:
            continue
        finally:
            stream.close()
        if len(out) == most:
            break
    if not out:
        # a table without manifests: its newest complete versions count
        done = [d for d in list_dirs(spark, table_path) if path_exists(spark, f"{table_path}/{d}/_SUCCESS")]
        whole = {p: v for v in sorted(done, key=_number) for p in _partitions(spark, table_path, v, depth)}
        out = [whole] if whole else []
    return out


def _number(version: str) -> int:
    return int(version.split("=")[1])


def _publish(spark: SparkSession, table_path: str, state: dict[str, str]) -> None:
    number = max(_manifests(spark, table_path), default=0) + 1
    fs, p = _fs(spark, f"{table_path}/{MANIFESTS}/{number}.json")
    stream = fs.create(p, False)  # fails if another merge has just published this number
    stream.writeBytes(json.dumps(state))
    stream.close()


def unused_folders(spark: SparkSession, table_path: str, partition_cols: Sequence[str]) -> list[str]:
    """Partition folders that none of the newest ``KEPT`` states needs, left by merges of any process."""
    depth = len(partition_cols)
    used = {f"{v}/{p}" for state in _states(spark, table_path, depth, KEPT) for p, v in state.items()}
    versions = [d for d in list_dirs(spark, table_path) if d.startswith(f"{VERSION}=")]
    return [f for v in versions for p in _partitions(spark, table_path, v, depth) if (f := f"{v}/{p}") not in used]


def _clean(spark: SparkSession, table_path: str, depth: int) -> None:
    """Delete what this process wrote to the table and no readable state names."""
    used = {f"{v}/{p}" for state in _states(spark, table_path, depth, KEPT) for p, v in state.items()}
    mine = _written.setdefault(table_path, set())
    for folder in sorted(mine - used):
        fs, p = _fs(spark, f"{table_path}/{folder}")
        fs.delete(p, True)
        mine.discard(folder)


def _folder_values(folder: str) -> tuple[str, ...]:
    return tuple(unquote(part.split("=", 1)[1]) for part in folder.split("/"))


def _keys_stay(rows: DataFrame, key: Sequence[str], part: Sequence[str], most: int | None) -> bool:
    """Whether every key has all its rows in one partition, and at most ``most`` of them (None: any number).

    Only these columns are read and shuffled.
    """
    place = F.struct(*part)
    keys = rows.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    return keys.where((F.col("first") != F.col("last")) | (F.col("n") > most if most else F.lit(False))).isEmpty()


def merge_into(spark: SparkSession, table_path: str, batch: DataFrame, key: Sequence[str], order: Sequence[str],
               partition_cols: Sequence[str], combine: Callable[..., DataFrame] | None = None, from_files: bool = False) -> None:
    """Merge ``batch`` into the table at ``table_path``, which is made if it does not exist.

    ``combine`` turns old and new rows of the touched partitions into what is stored, and may add columns, which it gets
    back as null for new rows; by default, the current row of each key is kept.

    ``from_files`` says that the batch is read straight from files, so that a look at its keys costs little. If they stay in
    their partitions, ``combine`` also gets ``fixed``, the partition columns, and ``place``, which shuffles rows to where they
    are stored. What it groups by ``fixed`` and the key after that needs no shuffle of its own.
    """
    part = list(partition_cols)
    # current rows are found after the shuffle to their place; a key with many rows is better reduced before any shuffle
    most = None if combine else FEW
    combine = combine or (lambda rows, fixed=(), place=lambda found: found: latest_rows(place(rows), [*fixed, *key], order))
    state = (_states(spark, table_path, len(part), 1) or [{}])[0]
    rows = batch
    if state:
        # one row per partition of the batch
        touched = {tuple(NULL_PARTITION if v in (None, "") else str(v) for v in r) for r in batch.select(*part).distinct().collect()}
        old = {p: v for p, v in state.items() if _folder_values(p) in touched}
        if old:
            rows = _read(spark, table_path, combine(batch).schema, old).unionByName(batch, allowMissingColumns=True)
    version = f"{VERSION}={max((_number(d) for d in list_dirs(spark, table_path) if d.startswith(VERSION)), default=0) + 1}"

    def place(found: DataFrame) -> DataFrame:
        # neighbours in (partition, key) order share a task: few files each, and a large partition has many tasks
        return found.repartitionByRange(*part, *key)
    stay = from_files and _keys_stay(rows, key, part, most)
    stored = combine(rows, fixed=[c for c in part if c not in key], place=place) if stay else place(combine(rows))
    stored.sortWithinPartitions(*part).write.partitionBy(*part).parquet(f"{table_path}/{version}")
    made = _partitions(spark, table_path, version, len(part))
    _written.setdefault(table_path, set()).update(f"{version}/{p}" for p in made)
    _publish(spark, table_path, state | dict.fromkeys(made, version))
    _clean(spark, table_path, len(part))


def _read(spark: SparkSession, table_path: str, schema: T.StructType, state: dict[str, str]) -> DataFrame:
    return spark.read.schema(schema).option("basePath", table_path) \
        .parquet(*[f"{table_path}/{v}/{p}" for p, v in state.items()]).select(*schema.fieldNames())


def read_current(spark: SparkSession, table_path: str, schema: T.StructType, partition_cols: Sequence[str]) -> DataFrame:
    """The newest state of a table."""
    states = _states(spark, table_path, len(partition_cols), 1)
    return _read(spark, table_path, schema, states[0]) if states else spark.createDataFrame([], schema)


def snapshot_key(params: dict) -> str:
    """Deterministic key of a request: sorted parameters, list values sorted."""
    canon = {k: (sorted(v) if isinstance(v, (list, tuple, set, frozenset)) else v) for k, v in params.items()}
    return hashlib.sha256(json.dumps(canon, sort_keys=True).encode()).hexdigest()[:24]


def snapshot(spark: SparkSession, root: str, params: dict, produce: Callable[[], DataFrame],
             force_refresh: bool = False) -> DataFrame:
    """Read-through snapshot: reuse the newest complete extract for ``params``, else build one.

    Each build writes a new version folder; a version counts only once its ``_SUCCESS`` marker
    exists, so an extract interrupted by a stop is never reused. Nothing is deleted.
    """
    base = f"{root.rstrip('/')}/{snapshot_key(params)}"
    if not force_refresh:
        for v in reversed(list_dirs(spark, base)):
            if path_exists(spark, f"{base}/{v}/_SUCCESS"):
                return spark.read.parquet(f"{base}/{v}")
    version = f"v{int(time.time() * 1000):015d}"
    produce().write.mode("errorifexists").parquet(f"{base}/{version}")
    return spark.read.parquet(f"{base}/{version}")
