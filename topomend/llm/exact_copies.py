"""Exact de-duplication against a catalogue of texts seen before.

A catalogue lists distinct text digests with the document that stays and the number of copies. Its index
is a minimal perfect hash per shard of the digest space: as many slots as digests, each holding a full
digest, the document that stays and the count. A new delivery is first grouped by digest, so a group of
any size is one row from then on; these rows meet their shard's index, a lookup compares all bytes of the
digest in the slot, and what isn't in the index forms groups of its own. The merged catalogue is joined
back to the documents, a plain equi-join whose frequent keys Spark splits.

Null texts count as empty. Of equal texts, the row with the largest id stays; null ids only stay where no
copy has an id. Rows that repeat both id and text can't be told apart and share their fate. Empty tables,
or an empty catalogue, give empty or plain results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.llm.batches import mix
from topomend.session import cut_lineage

#: Shards of the digest space; one shard of the index is in memory at a time.
SHARDS = 256
CATALOGUE = "digest binary, keep_id long, group_size long"


class SlotIndex:
    """A minimal perfect hash over distinct 32-byte digests.

    Digests that have a position of the first bit array to themselves are placed there; the others go on
    to the next, smaller array. A digest's slot is the number of set bits before its own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left = np.arange(len(digests))
        while len(left):
            size = max(8, len(left) * 3 // 2)
            at = self._positions(digests[left], len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        self.before = np.cumsum([0, *(x.sum() for x in self.levels)])
        self.ranks = [np.cumsum(x) - 1 for x in self.levels]

    @staticmethod
    def _positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        words = np.ascontiguousarray(digests).view("<u8")
        return (mix(words[:, 1] + np.uint64(level) * words[:, 2]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; what isn't in the index gets any slot or -1."""
        out = np.full(len(digests), -1, dtype=np.int64)
        left = np.arange(len(digests))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks)):
            at = self._positions(digests[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = self.before[level] + rank[at[hit]]
            left = left[~hit]
        return out


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(-1, 32)


def merge_shard(history: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The catalogue of one shard after a delivery: members of the index updated, others added."""
    old = _bytes(history["digest"])
    index = SlotIndex(old)
    order = np.argsort(index.slots(old))  # row of each slot
    digests, keep, size = old[order], history["keep_id"].to_numpy(object)[order], history["group_size"].to_numpy()[order]
    asked = _bytes(new["digest"])
    slot = index.slots(asked)
    member = slot >= 0
    member[member] = (digests[slot[member]] == asked[member]).all(axis=1)
    for s, k in zip(slot[member], new["keep_id"].to_numpy(object)[member]):
        keep[s] = k if pd.isna(keep[s]) else keep[s] if pd.isna(k) else max(keep[s], k)
    size[slot[member]] += new["group_size"].to_numpy()[member]
    merged = pd.DataFrame({"digest": [x.tobytes() for x in digests], "keep_id": keep, "group_size": size})
    both = pd.concat([merged, new.loc[~member, merged.columns]], ignore_index=True)
    return both.astype({"keep_id": "Int64", "group_size": "int64"})


def digest_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: its SHA-256 digest, the largest id and the number of rows."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest")
    return docs.select(digest, F.col(key).cast("long").alias("id")).groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"))


def merge_catalogue(history: DataFrame, new: DataFrame) -> DataFrame:
    """The catalogue after a delivery, from the one before it and the delivery's ``digest_groups``."""
    shard = F.pmod(F.xxhash64("digest"), F.lit(SHARDS)).alias("shard")
    return history.select(shard, "*").groupBy("shard").cogroup(new.select(shard, "*").groupBy("shard")) \
        .applyInPandas(merge_shard, CATALOGUE)


def mark_copies(docs: DataFrame, catalogue: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256; columns of these names are replaced."""
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    found = catalogue.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    return docs.drop(*added).withColumn("text_sha256", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)) \
        .join(found, "text_sha256").withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id"))) \
        .select(*[c for c in docs.columns if c not in added], *added)


def mark_copies_within(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``mark_copies`` for a table on its own: its older half of ids is the catalogue for the other."""
    middle = docs.agg((F.min(key) / 2 + F.max(key) / 2).alias("m")).first()["m"]
    old = F.coalesce(F.col(key) < F.lit(middle), F.lit(False))
    catalogue = merge_catalogue(digest_groups(docs.filter(old), key, text), digest_groups(docs.filter(~old), key, text))
    return mark_copies(docs, cut_lineage(catalogue), key, text)


def copies_report(docs: DataFrame) -> DataFrame:
    """Per document: the copy that stays, the number of equal texts, whether it stays, and its digest."""
    return mark_copies_within(docs.select("doc_id", "text")).drop("text")
