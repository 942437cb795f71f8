"""Polygonizing noded arcs into faces, distributed.

A face can span any number of grid cells, so faces are not built per tile
and the linework is never gathered in one place:

1. Every arc gives two half-edges. At each node the outgoing half-edges are
   ordered by angle (a window partitioned by node); the successor of a
   half-edge arriving at a node is the outgoing one just clockwise of its
   twin, so every cycle keeps its face on the left.
2. Cycles are labelled with their smallest half-edge id. Half-edges are dealt to
   tasks by tiles of the map, so most cycles lie in one task and are labelled there; of the others,
   only the ends of their stretches go on. These are labelled by pointer
   doubling: each round joins the state with itself and doubles the span,
   so a cycle of L stretches needs about log2(L) rounds, and then takes part
   in none. Every round is checkpointed into the shared checkpoint folder. The same rounds give each
   half-edge its offset to the label, i.e. its position in the ring.
3. Arcs whose two half-edges share a label bound no face: they are the
   dangles and bridges. They are dropped, the successors recomputed and
   only the cycles that held them are relabelled, once.
4. Counter-clockwise cycles are shells; clockwise ones are holes (or the
   outer boundary of a connected piece). A hole goes to the smallest shell
   whose box strictly holds its own and that contains one of its points, found
   with a grid join on the shells' boxes and a ray-crossing count against the shell's segments.
5. A cycle that passes a node more than once is split there into simple rings: a shell that an island touches, or
   islands that touch each other. Each passage goes on where the one before it did, which closes the stretch
   between them. Only the cycles that do so are labelled once more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topomend.session import cut_lineage

MAX_ROUNDS = 64
# Grid cell for assigning holes, in node-grid units (250 m with the default grids).
HOLE_CELL = 250_000_000.0
BANDS_PER_CELL = 10
# Tile whose half-edges are linked in one task, in node-grid units (1 km with the default grids).
TILE = 1_000_000_000.0
# A task follows cycles among so many half-edges at a time.
FOLLOWED = 1 << 20


def measure_arcs(arcs: DataFrame, unit: float) -> DataFrame:
    """What half-edges need to know of their arcs, without the vertices.

    ``arcs`` needs arc_id (long) and verts (array<struct<FX, FY>>, node
    grid). ``unit`` is the size of one node-grid step in map units. Output:
    arc_id, ends (origin and angle of the half-edge that begins at the first vertex, and at the last), area (signed
    contribution of the first to the enclosed area, map units), length and box columns.
    """
    n = F.size("verts")
    segs = F.zip_with(F.slice("verts", 1, n - 1), F.slice("verts", 2, n - 1), lambda a, b: F.struct(
        ((b["FX"] - a["FX"]).cast("double") * (b["FY"] + a["FY"]).cast("double")).alias("t"),
        F.hypot((b["FX"] - a["FX"]).cast("double"), (b["FY"] - a["FY"]).cast("double")).alias("l"),
    ))
    xs = F.transform("verts", lambda p: p["FX"])
    ys = F.transform("verts", lambda p: p["FY"])

    def end(o, p):
        return F.struct(o.alias("origin"), F.atan2((p["FY"] - o["FY"]).cast("double"), (p["FX"] - o["FX"]).cast("double")).alias("angle"))

    return arcs.select(
        "arc_id", F.array(end(F.get("verts", 0), F.get("verts", 1)), end(F.get("verts", n - 1), F.get("verts", n - 2))).alias("ends"),
        (F.aggregate(segs, F.lit(0.0), lambda acc, e: acc + e["t"]) * (-0.5 * unit * unit)).alias("area"),
        (F.aggregate(segs, F.lit(0.0), lambda acc, e: acc + e["l"]) * unit).alias("length"),
        F.array_min(xs).alias("min_fx"), F.array_min(ys).alias("min_fy"),
        F.array_max(xs).alias("max_fx"), F.array_max(ys).alias("max_fy"),
    )


def half_edges(measured: DataFrame) -> DataFrame:
    """Two half-edges per arc: h, the fields of ``ends``, area, length and box columns."""
    return measured.select("*", F.posexplode("ends").alias("_side", "_e")).select(
        (F.col("arc_id") * 2 + F.col("_side")).alias("h"), "_e.*",
        F.when(F.col("_side") == 0, F.col("area")).otherwise(-F.col("area")).alias("area"),
        "length", "min_fx", "min_fy", "max_fx", "max_fy")


def successors(hedges: DataFrame, *others: str) -> DataFrame:
    """(h, nxt): the next half-edge around the face on the left of h; ``others`` are further columns of nxt."""
    tile = [F.floor(F.col(f"origin.{c}") / TILE).alias(f"_{c}") for c in ("FX", "FY")]
    dealt = hedges.select("h", "origin", "angle", *others, *tile).repartition("_FX", "_FY")
    w = Window.partitionBy("_FX", "_FY", "origin").orderBy("angle", "h")
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = F.struct("h", *others)
    ring = dealt.select("h", F.coalesce(F.lag(out).over(w), F.last(out).over(wall)).alias("pred"))
    # The half-edge arriving through the twin of o continues with pred(o).
    return ring.select(F.col("h").bitwiseXOR(F.lit(1)).alias("h"), F.col("pred.h").alias("nxt"), *[f"pred.{c}" for c in others])


STRETCHES = "h long, nxt long, head long, at long, n long, onward long, steps long, least long, off long"


def _follow(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Follows successors (h, nxt) as far as a task has them.

    Each half-edge gets its stretch (``head``, the first half-edge) and its place there (``at``). For a whole cycle, head is
    its least member and ``n`` its length. The head of any other stretch also tells where it goes on (``onward``), its
    length (``steps``) and its least member with the place of that (``least``, ``off``).
    """
    def heads(back: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(len(back).bit_length()):
            if not steps[back].any():
                break
            steps, back = steps + steps[back], back[back]
        return back, steps

    def stretches(h: np.ndarray, nxt: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(h)
        h, nxt = h[order], nxt[order]
        every = np.arange(len(h))
        to = np.minimum(np.searchsorted(h, nxt), len(h) - 1)
        here = h[to] == nxt
        back, led = every.copy(), np.zeros(len(h), dtype=bool)
        back[to[here]], led[to[here]] = every[here], True
        head, at = heads(back, led.astype(np.int64))
        n, whole = np.zeros(len(h), dtype=np.int64), led[head]
        if whole.any():
            of = np.cumsum(whole) - 1
            jump = of[to[whole]]
            least = np.arange(len(jump))
            for _ in range(len(jump).bit_length()):
                least, jump = np.minimum(least, least[jump]), jump[jump]
            first = least == np.arange(len(least))
            back = np.where(first, least, of[back[whole]])
            at[whole] = heads(back, (~first).astype(np.int64))[1]
            head[whole] = every[whole][least]
            n[whole] = np.bincount(least)[least]
        # Members are in the order of their ids, so the first of a stretch is its least.
        begins, low = np.unique(head[~whole], return_index=True)
        low = every[~whole][low]
        ends = every[~here]
        onward, steps, least, off = (np.zeros(len(h), dtype=np.int64) for _ in range(4))
        onward[head[ends]], steps[head[ends]] = nxt[ends], at[ends] + 1
        least[begins], off[begins] = h[low], at[low]
        inner = np.ones(len(h), dtype=bool)
        inner[begins] = False
        columns = [pa.array(h), pa.array(nxt), pa.array(h[head]), pa.array(at), pa.array(n, mask=~whole)]
        return pa.RecordBatch.from_arrays(columns + [pa.array(x, mask=inner) for x in (onward, steps, least, off)],
                                          names=["h", "nxt", "head", "at", "n", "onward", "steps", "least", "off"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([batch[c].to_numpy() for c in ("h", "nxt")])
            rows += batch.num_rows
            if rows >= most:
                yield stretches(*map(np.concatenate, zip(*held)))
                held, rows = [], 0
        if rows:
            yield stretches(*map(np.concatenate, zip(*held)))

    return follow


def label_cycles(nexts: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every cycle of the successor function (h, nxt) with its smallest member.

    Output: h, nxt, lab (cycle label), pos (0 for the label, then along nxt),
    n (cycle length).

    Tasks first follow the successors among their own rows, so it helps if these lie together. What is left are stretches.
    After k rounds a stretch knows the least member of the 2**k stretches that begin with it, how far off it is (``off``) and
    how long they are (``span``). When both halves of them have the same least member, they go round the cycle, and the distance
    between the two is the cycle's length. All stretches of a cycle find this out within two rounds. Finished ones are
    then set aside, so a round handles only cycles that are still open.
    """
    members = cut_lineage(nexts.select("h", "nxt").mapInArrow(_follow(FOLLOWED), STRETCHES))
    st = members.filter("onward IS NOT NULL").select(
        F.col("head").alias("h"), F.col("onward").alias("jump"), F.col("least").alias("lab"), "off", F.col("steps").alias("span"), "n")
    done = st.limit(0)
    for _ in range(max_rounds):
        if st.filter("n IS NULL").isEmpty():
            ends = done.unionByName(st).select(F.col("h").alias("head"), "lab", "off", "n")
            whole = members.filter("n IS NOT NULL").select("h", "nxt", F.col("head").alias("lab"), F.col("at").alias("pos"), "n")
            return whole.unionByName(members.filter("n IS NULL").select("h", "nxt", "head", "at").join(ends, "head").select(
                "h", "nxt", "lab", F.pmod(F.col("at") - F.col("off"), F.col("n")).alias("pos"), "n"))
        other = st.select(F.col("h").alias("jump"), F.col("jump").alias("_jump2"), F.col("lab").alias("_lab2"),
                          F.col("off").alias("_off2"), F.col("span").alias("_span2"), F.col("n").alias("_n2"))
        better = F.col("_n2").isNotNull() | (F.col("_lab2") < F.col("lab"))
        off2 = F.col("_off2") + F.col("span")
        new = st.filter("n IS NULL").join(other, "jump").select(
            "h", F.col("_jump2").alias("jump"),
            F.when(better, F.col("_lab2")).otherwise(F.col("lab")).alias("lab"),
            F.when(F.col("_n2").isNotNull(), off2 % F.col("_n2")).when(better, off2).otherwise(F.col("off")).alias("off"),
            (F.col("span") + F.col("_span2")).alias("span"),
            F.coalesce("_n2", F.when(F.col("_lab2") == F.col("lab"), off2 - F.col("off"))).alias("n"),
        )
        done = done.unionByName(st.filter("n IS NOT NULL"))
        st = cut_lineage(new)
    raise RuntimeError("cycle labelling did not converge")


def split_at_touches(walks: DataFrame) -> DataFrame:
    """(h, lab, pos) of the simple rings that make up closed walks (h, origin, lab, pos).

    A walk around a face never crosses itself. So its stretches between two passages of a node lie within each other
    or apart, and can all be closed at once.
    """
    passages = Window.partitionBy("lab", "origin").orderBy("pos")
    whole = passages.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = walks.select("lab", "pos", F.coalesce(F.lag("h").over(passages), F.last("h").over(whole)).alias("nxt"))
    lengths = walks.groupBy("lab").agg((F.max("pos") + 1).alias("n"))
    into = walks.join(lengths, "lab").select("lab", ((F.col("pos") + 1) % F.col("n")).alias("pos"), "h")
    return label_cycles(into.join(out, ["lab", "pos"]).select("h", "nxt")).select("h", "lab", "pos")


def measure_cycles(hedges: DataFrame) -> DataFrame:
    """Signed area, length, number of arcs, box (node grid) and a point of every labelled cycle."""
    return hedges.groupBy("lab").agg(
        F.sum("area").alias("area"), F.sum("length").alias("length"), F.count("*").alias("n_arcs"),
        F.min("min_fx").alias("min_fx"), F.min("min_fy").alias("min_fy"),
        F.max("max_fx").alias("max_fx"), F.max("max_fy").alias("max_fy"),
        F.min_by("origin", "h").alias("p"),
    )


def faces_from_arcs(arcs: DataFrame, unit: float, cell: float = HOLE_CELL) -> dict[str, DataFrame]:
    """Polygonize arcs (arc_id, verts).

    Returns a dict of DataFrames:

    * ``faces``: face (label of its shell), area, perimeter, n_holes, bbox
      (map units, from node-grid longs times ``unit``);
    * ``rings``: lab, face, is_hole, n_arcs, length, abs_area, bbox of every simple ring;
    * ``face_arcs``: face, arc_id, h (the half-edge on the face's side), lab and pos (its ring and place there);
    * ``touches``: face, is_hole, origin and n_passes of nodes that a connected piece of a face's boundary passes more
      than once (is_hole: the piece doesn't enclose the face);
    * ``hedges``: half-edges with the labels of their walks (lab, pos) after bridge removal;
    * ``bridges``: arc_id of arcs that bound no face on either side.
    """
    measured = measure_arcs(arcs, unit)
    walks = label_cycles(successors(half_edges(measured)))
    side = lambda c, d: F.max(F.when(F.col("h").bitwiseAND(F.lit(1)) == d, F.col(c))).alias(f"_{c}{d}")
    per_arc = walks.groupBy(F.shiftright("h", 1).alias("arc_id")).agg(*[side(c, d) for c in ("lab", "pos") for d in (0, 1)])
    known = lambda d: F.get("ends", d).withField("lab", F.col(f"_lab{d}")).withField("pos", F.col(f"_pos{d}"))
    labelled = cut_lineage(measured.join(per_arc, "arc_id").withColumn("ends", F.array(known(0), known(1))).withColumn(
        "bridge", F.col("_lab0") == F.col("_lab1")).drop("_lab0", "_lab1", "_pos0", "_pos1"))
    bridges = labelled.filter("bridge").select("arc_id")
    # Removing bridges only changes the cycles that held one; the others keep
    # their labels and positions, so only the half-edges of those cycles are
    # relabelled. The next half-edge is always one of the same old cycle.
    opened = labelled.filter("bridge").select(F.get("ends", 0)["lab"].alias("lab")).distinct().withColumn("opened", F.lit(True))
    kept = cut_lineage(half_edges(labelled.filter("NOT bridge")).join(opened, "lab", "left").na.fill(False, ["opened"]))
    relabelled = label_cycles(successors(kept, "opened").filter("opened")).select("h", "lab", "pos")
    hl = kept.filter("NOT opened").unionByName(kept.filter("opened").drop("lab", "pos").join(relabelled, "h")).drop("opened", "angle")
    hl = cut_lineage(hl).withColumn("arc_id", F.shiftright("h", 1))

    cycles = cut_lineage(measure_cycles(hl))
    shells = cycles.filter(F.col("area") > 0)
    holes = cycles.filter(F.col("area") < 0)

    # Candidate shells whose box holds the whole box of the hole. The outer boundary of a piece has the box of its
    # own outermost faces on some side, so it never becomes a hole of one of them.
    hp = holes.select(F.col("lab").alias("hole"), F.col("p.FX").alias("px"), F.col("p.FY").alias("py"),
                      F.floor(F.col("p.FX") / cell).cast("long").alias("_hcx"),
                      F.floor(F.col("p.FY") / cell).cast("long").alias("_hcy"),
                      F.col("min_fx").alias("_x0"), F.col("min_fy").alias("_y0"),
                      F.col("max_fx").alias("_x1"), F.col("max_fy").alias("_y1"))
    sb = shells.select(F.col("lab").alias("shell"), F.col("area").alias("shell_area"),
                       "min_fx", "min_fy", "max_fx", "max_fy")
    sb = sb.withColumn("_scx", F.explode(F.sequence(F.floor(F.col("min_fx") / cell).cast("long"),
                                                    F.floor(F.col("max_fx") / cell).cast("long")))) \
        .withColumn("_scy", F.explode(F.sequence(F.floor(F.col("min_fy") / cell).cast("long"),
                                                 F.floor(F.col("max_fy") / cell).cast("long"))))
    cand = hp.join(sb, (hp["_hcx"] == sb["_scx"]) & (hp["_hcy"] == sb["_scy"])
                   & (hp["_x0"] > sb["min_fx"]) & (hp["_x1"] < sb["max_fx"])
                   & (hp["_y0"] > sb["min_fy"]) & (hp["_y1"] < sb["max_fy"]))
    # A ray along +x only meets segments that span its y, so holes and segments of a shell meet by bands of y.
    band = lambda y: F.floor(y / (cell / BANDS_PER_CELL)).cast("long")
    cand = cand.select("hole", "px", "py", "shell", "shell_area", band(F.col("py")).alias("_band"))
    cand = cut_lineage(cand)
    around = hl.select("arc_id", F.col("lab").alias("shell")).join(cand.select("shell").distinct(), "shell", "left_semi")
    shell_segs = around.join(arcs.select("arc_id", "verts"), "arc_id").select(
        "shell", F.explode(F.zip_with(
            F.slice("verts", 1, F.size("verts") - 1), F.slice("verts", 2, F.size("verts") - 1),
            lambda a, b: F.struct(a["FX"].alias("x0"), a["FY"].alias("y0"), b["FX"].alias("x1"), b["FY"].alias("y1")),
        )).alias("s")).filter("s.y0 <> s.y1")
    shell_segs = shell_segs.withColumn("_band", F.explode(F.sequence(
        band(F.least("s.y0", "s.y1")), band(F.greatest("s.y0", "s.y1")))))
    crossings = cand.join(shell_segs, ["shell", "_band"]).filter(
        ((F.col("s.y0") > F.col("py")) != (F.col("s.y1") > F.col("py")))
        & (F.col("px") < F.col("s.x0") + (F.col("py") - F.col("s.y0")).cast("double")
           * (F.col("s.x1") - F.col("s.x0")).cast("double") / (F.col("s.y1") - F.col("s.y0")).cast("double"))
    ).groupBy("hole", "shell", "shell_area").agg(F.count("*").alias("_c"))
    owner = crossings.filter(F.col("_c") % 2 == 1).groupBy("hole").agg(
        F.min_by("shell", F.struct("shell_area", "shell")).alias("face")
    )

    passes = cut_lineage(hl.groupBy("lab", "origin").agg(F.count("*").alias("n_passes")).filter("n_passes > 1"))
    touched = passes.select("lab").distinct().withColumn("touched", F.lit(True))
    piece_face = shells.select("lab", F.col("lab").alias("face"), F.lit(False).alias("is_hole")).unionByName(
        owner.select(F.col("hole").alias("lab"), "face", F.lit(True).alias("is_hole")))
    piece_face = cut_lineage(piece_face.join(touched, "lab", "left").na.fill(False, ["touched"]))
    touches = cut_lineage(passes.join(piece_face, "lab").select("face", "is_hole", "origin", "n_passes"))
    bounding = cut_lineage(hl.join(piece_face, "lab"))
    simple = split_at_touches(bounding.filter("touched"))
    parts = cut_lineage(bounding.filter("touched").drop("lab", "pos", "is_hole").join(simple, "h"))
    part_rings = measure_cycles(parts).join(parts.select("lab", "face").distinct(), "lab").withColumn("is_hole", F.col("area") < 0)
    whole_rings = cycles.join(piece_face.filter("NOT touched").drop("touched"), "lab")
    rings = whole_rings.unionByName(part_rings).select(
        "lab", "face", "is_hole", "n_arcs", "length", F.abs("area").alias("abs_area"),
        (F.col("min_fx") * unit).alias("min_x"), (F.col("min_fy") * unit).alias("min_y"),
        (F.col("max_fx") * unit).alias("max_x"), (F.col("max_fy") * unit).alias("max_y"),
    )
    rings = cut_lineage(rings)
    faces = rings.groupBy("face").agg(
        F.sum(F.when(F.col("is_hole"), -F.col("abs_area")).otherwise(F.col("abs_area"))).alias("area"),
        F.sum("length").alias("perimeter"),
        F.sum(F.col("is_hole").cast("int")).cast("int").alias("n_holes"),
        F.min_by(F.struct("min_x", "min_y", "max_x", "max_y"), F.col("is_hole")).alias("b"),
    ).select("face", "area", "perimeter", "n_holes", "b.min_x", "b.min_y", "b.max_x", "b.max_y")
    place = ["face", "arc_id", "h", "lab", "pos"]
    face_arcs = bounding.filter("NOT touched").select(place).unionByName(parts.select(place))
    return {"faces": faces, "rings": rings, "face_arcs": face_arcs, "touches": touches, "hedges": hl, "bridges": bridges}
