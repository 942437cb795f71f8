"""Byte-level BPE: encoding texts to token ids by merge ranks, and decoding ids to bytes.

The rank file (one ``base64-token rank`` pair per line) is read once by the driver and broadcast; its
size is fixed by the vocabulary, not by the data. Texts are split by the vocabulary's pattern and every
piece is merged on its own. A segment tree over the byte positions of a piece holds the leftmost pair
of lowest rank at its root, so a merge costs a few logarithmic updates and a piece of n bytes costs
O(n log n), also where a text is one long run of letters.

Null texts encode to no ids. Empty tables give empty tables. Columns named like the added ones are
replaced; all others stay.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.llm.batches import list_column, text_slices

#: White space as Unicode's White_Space property has it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The vocabulary's split pattern.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
          rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Pieces and words whose ids are remembered by a task at a time.
REMEMBERED = 400_000

NONE = 1 << 62


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file at any path that Spark can read."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (row.value.split() for row in spark.read.text(path).collect() if row.value.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: merge the leftmost pair of lowest rank until no pair has a rank."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    size = 1 << max(0, (n - 2).bit_length())
    tree = [NONE] * (2 * size)  # rank * n + position: the least one is the leftmost of lowest rank
    ends = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for k in range(size - 1, 0, -1):
        tree[k] = min(tree[2 * k], tree[2 * k + 1])

    def put(i: int, value: int) -> None:
        k = size + i
        tree[k] = value
        while k > 1:
            k >>= 1
            least = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == least:
                break
            tree[k] = least

    def pair(i: int) -> int:
        middle = ends[i]
        rank = ranks.get(piece[i:ends[middle]]) if middle < n else None
        return NONE if rank is None else rank * n + i

    while tree[1] != NONE:
        left = tree[1] % n
        right = ends[left]
        ends[left] = ends[right]
        if ends[left] < n:
            before[ends[left]] = left
        if right < n - 1:
            put(right, NONE)
        put(left, pair(left))
        if left:
            put(before[left], pair(before[left]))
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return out


class Encoder:
    """Encodes texts; remembers the ids of recent pieces and words, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PIECES).findall
        self.wide_gap = re.compile(r" [\s\x85]").search
        # A piece split again is itself, so one table serves pieces and words.
        self.known: dict[str, bytes] = {}

    def _remember(self, word: str, packed: bytes) -> None:
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed

    def _piece(self, piece: str) -> bytes:
        packed = self.known.get(piece)
        if packed is None:
            packed = np.array(merge_piece(piece.encode(), self.ranks), dtype=np.int32).tobytes()
            self._remember(piece, packed)
        return packed

    def _word(self, word: str) -> bytes:
        pieces = self.split(word)
        packed = b"".join(map(self._piece, pieces))
        if len(pieces) > 1:
            self._remember(word, packed)
        return packed

    def packed(self, text: str) -> bytes:
        """Ids of ``text`` as packed 32-bit integers.

        A space before a character that isn't white space always begins a piece, so such texts are
        cut there first, and repeated words are looked up whole.
        """
        if not text:
            return b""
        if self.wide_gap(text) or text[-1] == " ":
            return b"".join(map(self._piece, self.split(text)))
        first, *rest = text.split(" ")
        known, word = self.known.get, self._word
        return word(first) + b"".join([known(w := " " + x) or word(w) for x in rest])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), dtype=np.int32).tolist()


class Decoder:
    """Turns ids into bytes, for whole batches at once."""

    def __init__(self, ranks: dict[bytes, int]):
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
        self.known = np.array([i in by_id for i in range(len(tokens))], dtype=bool)
        self.sizes = np.array([len(x) for x in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All bytes in a row, and the byte offset before each id and after the last."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.known) or not self.known[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        sizes = self.sizes[ids]
        offsets = np.zeros(len(ids) + 1, dtype=np.int64)
        np.cumsum(sizes, out=offsets[1:])
        shift = np.repeat(self.starts[ids] - offsets[:-1], sizes)
        return self.data[shift + np.arange(offsets[-1])], offsets


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    names = batch.schema.names
    if name in names:
        return batch.set_column(names.index(name), name, column)
    return batch.append_column(name, column)


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: Encoder, text: str = "text",
                   ids: str = "ids") -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole, text):
            packed = [encoder.packed(x or "") for x in batch[text].to_pylist()]
            values = np.frombuffer(b"".join(packed), dtype=np.int32)
            yield _with(batch, ids, list_column(values, np.array([len(x) // 4 for x in packed], dtype=np.int64)))


def decode_batches(batches: Iterator[pa.RecordBatch], decoder: Decoder, ids: str = "ids",
                   out: str = "decoded") -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch[ids]
        data, offsets = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        counts = np.zeros(len(lists) + 1, dtype=np.int64)
        np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), out=counts[1:])
        ends = offsets[counts].astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        yield _with(batch, out, column)


def _schema(df: DataFrame, **added: T.DataType) -> T.StructType:
    kept = [T.StructField(f.name, added.pop(f.name, f.dataType)) for f in df.schema]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the array of token ids of ``text`` in column ``ids``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))
    return docs.mapInArrow(lambda batches: encode_batches(batches, Encoder(ranks.value), text, ids),
                           _schema(docs, **{ids: T.ArrayType(T.IntegerType())}))


def decode_documents(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in column ``out``; an unknown id fails the job."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(encoded.sparkSession, ranks_path))
    return encoded.mapInArrow(lambda batches: decode_batches(batches, Decoder(ranks.value), ids, out),
                              _schema(encoded, **{out: T.BinaryType()}))


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """``docs`` with token ids and, for checks, the bytes that they decode to; ``text`` itself is left out.

    The same as ``decode_documents(encode_documents(docs))``, in one pass.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))
    schema = _schema(docs, **{ids: T.ArrayType(T.IntegerType()), decoded: T.BinaryType()})
    schema = T.StructType([f for f in schema if f.name != text])

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, Encoder(ranks.value), text, ids)
        for batch in decode_batches(encoded, Decoder(ranks.value), ids, decoded):
            yield batch.select(schema.names)

    return docs.mapInArrow(round_trip, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Check table of a tokenization run: per document the number of ids and digests of ids and bytes.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256.
    """
    return encode_and_decode(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
