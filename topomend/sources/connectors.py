"""Import of user-drawn connector lines from GeoJSON text.

Connectors close road ends between the two edges so that the linking job's
faces close. The import reads the connector table with its declared schema,
lower-cases column names, parses each GeoJSON geometry and splits the rows:

* accepted: valid JSON whose ``type`` is exactly ``LineString`` or
  ``MultiLineString``, with every line holding at least 2 positions of 2 or
  3 numbers (a third number is dropped);
* rejected, with a reason: ``invalid_json``, else ``bad_type``, else
  ``bad_coordinates``.

Parsing uses ``try_parse_json`` and typed ``try_variant_get`` so it stays
inside the JVM and never fails a task on a bad row. A written import
replaces any earlier one in the same folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topomend.operators.layer_ops import check_layer
from topomend.operators.numbering import number_rows
from topomend.schema import GEOM, DEFAULT_SRID, LAYER_SCHEMAS
from topomend.sources.layers import check_schema, same_type

LINE_TYPES = ("LineString", "MultiLineString")
#: Stored type of coordinates that are numbers throughout; text and booleans would convert to numbers when read.
NUMBERS_ONLY = r"^(ARRAY<)+(BIGINT|DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE)>+$"


@dataclass
class ConnectorImport:
    lines: DataFrame      # gid, geom (kind line, 2D), plus the other columns
    rejected: DataFrame   # gid, reason, geojson


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def _positions_ok(line: Column) -> Column:
    return (F.size(line) >= 2) & F.forall(
        line, lambda p: p.isNotNull() & F.size(p).isin(2, 3) & F.forall(p, lambda n: n.isNotNull())
    )


def parse_connectors(connectors: DataFrame, srid: int = DEFAULT_SRID) -> ConnectorImport:
    """Split connector rows into line geometries and rejected rows (lazy)."""
    df = lower_case_columns(connectors)
    v = F.try_parse_json(F.col("geojson"))
    gtype = F.try_variant_get(v, "$.type", "string")
    single = F.try_variant_get(v, "$.coordinates", "array<array<double>>")
    multi = F.try_variant_get(v, "$.coordinates", "array<array<array<double>>>")
    lines = F.when(gtype == "LineString", F.array(single)).when(gtype == "MultiLineString", multi)
    stored = F.schema_of_variant(F.try_variant_get(v, "$.coordinates", "variant"))
    parsed = df.select("*", v.isNull().alias("_bad_json"), gtype.alias("_type"), lines.alias("_lines"),
                       stored.rlike(NUMBERS_ONLY).alias("_numbers"))
    ok_coords = F.coalesce("_numbers", F.lit(False)) & F.col("_lines").isNotNull() & (F.size("_lines") >= 1) & F.forall("_lines", _positions_ok)
    reason = (
        F.when(F.col("_bad_json"), F.lit("invalid_json"))
        .when(F.col("_type").isNull() | ~F.col("_type").isin(*LINE_TYPES), F.lit("bad_type"))
        .when(~ok_coords, F.lit("bad_coordinates"))
    )
    tagged = parsed.withColumn("_reason", reason)
    geom = F.struct(
        F.lit("line").alias("kind"), F.lit(srid).alias("srid"),
        F.transform("_lines", lambda ln: F.array(F.transform(
            ln, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"), F.lit(None).cast("double").alias("z"))
        ))).alias("parts"),
    )
    keep = [c for c in df.columns]
    accepted = tagged.filter(F.col("_reason").isNull()).select(*keep, geom.alias("geom"))
    rejected = tagged.filter(F.col("_reason").isNotNull()).select("gid", F.col("_reason").alias("reason"), "geojson")
    return ConnectorImport(lines=accepted, rejected=rejected)


def read_connector_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a connector table (Parquet, or line-delimited JSON when ``path`` ends in .json)."""
    declared = LAYER_SCHEMAS["connectors"]
    if path.endswith(".json") or path.endswith(".jsonl"):
        return lower_case_columns(spark.read.schema(declared).json(path))
    raw = lower_case_columns(spark.read.parquet(path))
    check_schema(raw.schema, declared, "connectors")
    return lower_case_columns(spark.read.schema(declared).parquet(path))


def import_connectors(spark: SparkSession, path: str, out_root: str, srid: int = DEFAULT_SRID) -> ConnectorImport:
    """Import connectors from ``path`` into ``out_root`` (lines and quarantine), replacing earlier imports."""
    parsed = parse_connectors(read_connector_table(spark, path), srid)
    lines_path = f"{out_root.rstrip('/')}/connector_lines"
    rejected_path = f"{out_root.rstrip('/')}/connector_quarantine"
    parsed.lines.write.mode("overwrite").parquet(lines_path)
    parsed.rejected.write.mode("overwrite").parquet(rejected_path)
    return ConnectorImport(lines=spark.read.parquet(lines_path), rejected=spark.read.parquet(rejected_path))


def connector_vertex_rows(lines: DataFrame) -> DataFrame:
    """One row per vertex of accepted connectors: gid, part, pos, x, y."""
    parts = lines.select("gid", F.posexplode("geom.parts").alias("part", "_p"))
    v = parts.select("gid", "part", F.posexplode(F.get("_p", 0)).alias("pos", "v"))
    return v.select("gid", F.col("part").cast("int"), F.col("pos").cast("int"), "v.x", "v.y")


def import_line_layer(layer: DataFrame, out_root: str, srid: int = DEFAULT_SRID) -> DataFrame:
    """Store any layer of lines as connectors below ``out_root``, replacing an earlier import; returns what was stored.

    Column names become lower case, and the one geometry column becomes ``geom``. Each row gets a key ``gid`` from 1 to n;
    a column that has this name already is kept as ``layer_gid``. All other columns and values stay, and so do multi-part
    lines and equal rows. The import fails if the layer has no geometry column of its own, two columns whose names differ
    in case only, or a row that isn't a line in the reference system ``srid``.
    """
    shapes = [f.name.lower() for f in layer.schema.fields if same_type(f.dataType, GEOM)]
    if len(shapes) != 1:
        raise ValueError(f"a line layer has one geometry column, not {len(shapes)}")
    names = {shapes[0]: "geom", "gid": "layer_gid"}
    columns = [names.get(c.lower(), c.lower()) for c in layer.columns]
    if len(set(columns)) < len(columns):
        raise ValueError(f"column names clash: {', '.join(sorted(columns))}")
    # Numbering goes through all rows, so a layer that isn't fit fails before an earlier import is replaced.
    rows = check_layer(layer.toDF(*columns), ("line",), srid, "geom.kind").withColumn("_order", F.xxhash64(*columns))
    path = f"{out_root.rstrip('/')}/connector_lines"
    number_rows(rows, ["_order"], "gid").select("gid", *columns).write.mode("overwrite").parquet(path)
    return layer.sparkSession.read.parquet(path)
