"""Versioned layer store: backups, atomic publication and run records.

Layout below a store root::

    backup/<table>_bk/            exact copies of job inputs
    _backups/                     backup records: whose each copy is, its rows and checksum
    versions/<version>/<layer>/   one folder per written layer
    _published/                   manifest: one row per published version
    _runs/                        run records: one row per finished step

A version becomes visible only when its manifest row is appended, after all
its layers are written, so readers never see a partly written version and
earlier versions stay readable. Run records let a restarted job skip the
steps it already finished and redo the rest with ``overwrite``.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.session import path_exists

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("layers", T.ArrayType(T.StringType())),
        T.StructField("published_at", T.TimestampType()),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("done_at", T.TimestampType()),
    ]
)


BACKUP_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),    # null while the copy is being written
        T.StructField("checksum", T.StringType()),
        T.StructField("at", T.TimestampType()),
    ]
)


class BackupExists(RuntimeError):
    """A backup target already exists and replacing it was not requested."""


class BackupIncomplete(RuntimeError):
    """A backup is missing, was never finished, or doesn't hold the rows that were copied."""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def backup_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/backup/{table}_bk"


def require_no_backup(spark: SparkSession, names: list[str], root: str) -> None:
    """Fail with ``BackupExists`` if any of the tables has a backup below ``root``."""
    clash = [n for n in names if path_exists(spark, backup_path(root, n))]
    if clash:
        raise BackupExists(f"backup already exists for {', '.join(sorted(clash))}; pass replace=True")


def _backup_record(spark: SparkSession, root: str, table: str):
    """The newest record of a table's backup, or None."""
    path = f"{root.rstrip('/')}/_backups"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(BACKUP_SCHEMA).parquet(path).filter(F.col("table_name") == table) \
        .orderBy(F.desc("at"), F.col("n_rows").isNull()).first()


def _record_backup(spark: SparkSession, root: str, *values) -> None:
    spark.createDataFrame([(*values, _now())], BACKUP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_backups")


def _contents(df: DataFrame) -> list:
    """Number of rows, and a checksum that doesn't depend on their order."""
    return [F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).cast("string").alias("checksum")]


def backup_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                  replace: bool = False, run_id: str | None = None) -> list[dict]:
    """Copy whole tables to ``backup/<name>_bk``.

    Every target is checked before anything is written: if one exists and
    ``replace`` is false the call fails and writes nothing. Only copies that ``run_id`` itself has begun are written
    again without it, so a restarted run never touches the backup of another one. Returns one dict
    per table with the target and whether an earlier backup was replaced.
    """
    targets = {name: backup_path(root, name) for name in tables}
    run_id = run_id or f"backup-{uuid.uuid4().hex[:12]}"
    if not replace:
        owners = {name: _backup_record(spark, root, name) for name in tables}
        require_no_backup(spark, [n for n, r in owners.items() if r is None or r["run_id"] != run_id], root)
    existing = {name: path_exists(spark, p) for name, p in targets.items()}
    out = []
    for name, df in tables.items():
        _record_backup(spark, root, name, run_id, None, None)
        seen = Observation()
        df.observe(seen, *_contents(df)).write.mode("overwrite").parquet(targets[name])
        _record_backup(spark, root, name, run_id, seen.get["n_rows"], seen.get["checksum"])
        out.append({"table_name": name, "path": targets[name], "replaced": bool(existing[name])})
    return out


def complete_backups(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The backups of several tables, checked against what one run copied; fails with ``BackupIncomplete`` if any isn't whole."""
    out, runs = {}, set()
    for name in names:
        record, path = _backup_record(spark, root, name), backup_path(root, name)
        if record is None or record["n_rows"] is None or not path_exists(spark, path):
            raise BackupIncomplete(f"no finished backup of {name}")
        out[name] = spark.read.parquet(path)
        if tuple(out[name].agg(*_contents(out[name])).first()) != (record["n_rows"], record["checksum"]):
            raise BackupIncomplete(f"the backup of {name} doesn't hold the rows that were copied")
        runs.add(record["run_id"])
    if len(runs) > 1:
        raise BackupIncomplete(f"the backups of {', '.join(names)} come from different runs")
    return out


def restore_backups(spark: SparkSession, root: str, names: list[str]) -> str:
    """Publish the backups of several tables as their newest version, all together; returns the version.

    All backups are checked first and stay where they are. Earlier versions stay readable.
    """
    backups, version = complete_backups(spark, root, names), f"v{uuid.uuid4().hex[:12]}"
    for name, rows in backups.items():
        write_version_layer(rows, root, version, name)
    publish_version(spark, root, version, names)
    return version


def version_path(root: str, version: str, layer: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}/{layer}"


def write_version_layer(df: DataFrame, root: str, version: str, layer: str,
                        cluster_cell: float | None = None, tile_cells: int = 10) -> str:
    """Write one layer of a version (overwrite, so a redo after a stop is safe).

    With ``cluster_cell`` rows are grouped by a coarse tile of their first
    vertex (``tile_cells`` cells a side) with a ``rebalance`` hint, so files
    hold whole tiles, a crowded tile is split by adaptive execution, and no
    sampling pass recomputes the input; inside a file rows are sorted by
    cell so Parquet row-group statistics prune spatial reads.
    """
    path = version_path(root, version, layer)
    if cluster_cell:
        first = F.get(F.get(F.get(F.col("geom.parts"), 0), 0), 0)
        cx = F.floor(first["x"] / cluster_cell)
        cy = F.floor(first["y"] / cluster_cell)
        df = (
            df.withColumn("_cx", cx).withColumn("_cy", cy)
            .withColumn("_tile", F.struct(F.floor(F.col("_cx") / tile_cells), F.floor(F.col("_cy") / tile_cells)))
            .hint("rebalance", "_tile")
            .sortWithinPartitions("_tile", "_cx", "_cy")
            .drop("_cx", "_cy", "_tile")
        )
    df.write.mode("overwrite").parquet(path)
    return path


def publish_version(spark: SparkSession, root: str, version: str, layers: list[str]) -> None:
    """Make a fully written version visible by appending its manifest row."""
    row = spark.createDataFrame([(version, list(layers), _now())], MANIFEST_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published")


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/_published"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def latest_version(spark: SparkSession, root: str, layer: str) -> str | None:
    rows = (
        published_versions(spark, root).filter(F.array_contains("layers", layer))
        .orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect()
    )
    return rows[0]["version"] if rows else None


def read_published(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """The newest published version of a layer."""
    version = latest_version(spark, root, layer)
    if version is None:
        raise FileNotFoundError(f"no published version of {layer} under {root}")
    return spark.read.parquet(version_path(root, version, layer))


def record_step(spark: SparkSession, root: str, run_id: str, version: str, step: str) -> None:
    row = spark.createDataFrame([(run_id, version, step, _now())], RUN_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_runs")


def run_steps(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/_runs"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(path)


def unfinished_run(spark: SparkSession, root: str, job: str) -> tuple[str, str, set[str]] | None:
    """The newest run of ``job`` that started but never published: (run_id, version, done steps)."""
    steps = run_steps(spark, root).filter(F.col("run_id").startswith(f"{job}-"))
    runs = steps.groupBy("run_id", "version").agg(
        F.collect_set("step").alias("steps"), F.max("done_at").alias("last")
    ).orderBy(F.col("last").desc()).collect()
    for r in runs:
        if "published" not in r["steps"]:
            return r["run_id"], r["version"], set(r["steps"])
        return None
    return None
