"""Web archives: writing pages as WARC records, and reading records back from untrusted archives.

Pages are written as text with Spark's own writer, so archives lie wherever Spark can write. Of pages with
equal payloads only the first is stored; the others become revisit records that refer to it.

An archive is read by cutting it at the record magic, ``WARC/1.0``. A payload may hold that text too, so
every cut is only a candidate. Each task tells for its candidates where their successors would begin, and
pointer jumping from the start of each file, twice as far each round, finds those that a reader following the
lengths would reach. The rest lie inside payloads and are put back there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topomend.session import cut_lineage, new_work_dir

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
#: Shorter payloads are stored each time.
LEAST_REVISIT = 100


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per row of ``pages`` into compressed archives below ``path``.

    Null payloads are empty, null addresses too; line breaks in an address become spaces. Among equal
    payloads of at least ``LEAST_REVISIT`` bytes the row with the smallest id is stored; rows without an id
    are always stored. An empty table writes an archive without records.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", " ").alias("url"),
                        body.alias("body"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    repeated = rows.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest") \
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(GAP))
    content = F.when(revisit, http).otherwise(F.concat(http, "body"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MAGIC), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Target-URI", F.col("url")),
        F.coalesce(header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))), F.lit("")),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))))
        .otherwise(F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(content).cast("string")), F.lit("\r\n"), content)
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[bytes, bytes]:
    lines = [line.partition(b":") for line in head.split(b"\r\n")]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _length(fields: dict[bytes, bytes]) -> int | None:
    said = fields.get(b"content-length", b"")
    return int(said) if said.isdigit() and len(said) < 16 else None


def _page(name: bytes | None) -> int | None:
    said = (name or b"").removeprefix(b"<urn:page:").removesuffix(b">")
    return int(said) if said.removeprefix(b"-").isdigit() else None


def record_size(piece: bytes) -> int | None:
    """Bytes from a record's magic to its successor's, by its own header; None without a usable header."""
    head, gap, _ = piece.partition(GAP.encode())
    length = _length(_fields(head)) if gap else None
    return None if length is None else len(MAGIC) + len(head) + length + 2 * len(GAP)


def read_record(piece: bytes) -> tuple[int | None, str, int | None, int, str]:
    """Page, type, page referred to, payload bytes and payload digest of a record (without its magic)."""
    head, _, rest = piece.partition(GAP.encode())
    fields = _fields(head)
    content = rest[:_length(fields) or 0]
    http, _, payload = content.partition(GAP.encode())
    kind = fields.get(b"warc-type", b"").decode("latin-1")
    page, refers = _page(fields.get(b"warc-record-id")), _page(fields.get(b"warc-refers-to"))
    if kind == "revisit":
        digest = fields.get(b"warc-payload-digest", b"").removeprefix(b"sha256:").decode("latin-1")
        return page, kind, refers, _length(_fields(http)) or 0, digest
    return page, kind, refers, len(payload), hashlib.sha256(payload).hexdigest()


RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
_RECORD = [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
           ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
_CANDIDATE = pa.schema([("file", pa.string()), ("at", pa.int64()), ("next", pa.int64()), *_RECORD, ("piece", pa.binary())])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offsets and contents of the pieces of files, which arrive in order and file by file.

    ``piece`` is filled only where a record may go on after the next magic.
    """
    file, end, open_to = None, 0, 0
    for batch in batches:
        out = []
        for name, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
            if name != file:  # what precedes the first magic
                file, end, open_to = name, len(piece), 0
                continue
            at, end = end, end + len(MAGIC) + len(piece)
            size = record_size(piece)
            whole = size == end - at and at >= open_to
            open_to = max(open_to, at + (size or 0))
            out.append((file, at, None if size is None else at + size,
                        *(read_record(piece) if whole else (None,) * 5), None if whole else piece))
        yield pa.RecordBatch.from_pylist([dict(zip(_CANDIDATE.names, row)) for row in out], schema=_CANDIDATE)


def reachable(links: DataFrame) -> DataFrame:
    """(file, at) of all links reached from offset 0 of their file.

    ``links`` has file, at and next. Round k follows 2**k links at once from all found so far, so the number
    of rounds is the logarithm of the longest chain.
    """
    found = cut_lineage(links.filter("at = 0").select("file", "at"))
    jumps = links.select("file", "at", "next")
    while True:
        further = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        further = cut_lineage(further.join(links.select("file", "at"), ["file", "at"], "left_semi"))
        if further.isEmpty():
            return found
        found = found.unionByName(further)
        then = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("_then"))
        jumps = cut_lineage(jumps.join(then, ["file", "next"]).select("file", "at", F.col("_then").alias("next")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """page_id, record_type, refers_to, payload_bytes and payload_digest of every record below ``path``."""
    pieces = spark.read.option("lineSep", MAGIC).text(path) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    found = cut_lineage(pieces.mapInArrow(
        _candidates, f"file string, at long, next long, {RECORD}, piece binary"))
    starts = reachable(found.select("file", "at", "next")).withColumn("start", F.col("at"))
    columns = [name for name, _ in _RECORD]
    plain = found.filter("piece IS NULL").join(starts, ["file", "at"], "left_semi").select(columns)
    owner = F.last("start", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    cut = found.filter("piece IS NOT NULL").select("file", "at", "piece").join(starts, ["file", "at"], "left")
    joined = cut.withColumn("owner", owner).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [read_record(MAGIC.encode().join(p["piece"] for p in row)) for row in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in records], schema=pa.schema(_RECORD))

    return plain.unionByName(joined.select("pieces").mapInArrow(read, RECORD))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in the session's shared work folder, and list the records as they read back."""
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
