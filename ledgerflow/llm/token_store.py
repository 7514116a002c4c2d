"""Token ids of a corpus as raw binary shards with a minimal perfect hash index.

A store is a folder on the shared file system:

* ``<shard>.ids``: the ids of the shard's documents one after another, unsigned
  little-endian, 16 bits each where the vocabulary allows it, else 32;
* ``<shard>.ends``: for each of these documents the number of ids up to its end,
  unsigned 64-bit;
* ``shards``: a Parquet table of the shards in document order;
* ``<bucket>.index``: a minimal perfect hash table from document ids to where their
  rows lie, with a fingerprint of each id so that unknown ids are told apart.

Documents are stored in ascending id order. File names are unique for each attempt
of a task, and only files that a finished write lists belong to the store, so a lost
executor leaves no wrong data behind.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import new_folder, table
from ledgerflow.llm.text_arrays import mix
from ledgerflow.llm.token_bytes import token_bytes

BUCKET_KEYS = 20_000
ROW_SCHEMA = "shard long, file string, width int, row long, doc_id long, n_tokens long"


# -- files ---------------------------------------------------------------------------


def write_file(path: str, data: bytes) -> None:
    files, where = fs.FileSystem.from_uri(path)
    files.create_dir(os.path.dirname(where), recursive=True)
    with files.open_output_stream(where) as out:
        out.write(data)


def read_file(path: str) -> bytes:
    files, where = fs.FileSystem.from_uri(path)
    with files.open_input_stream(where) as source:
        return source.read()


# -- minimal perfect hashing -----------------------------------------------------------


class PerfectHash:
    """Maps n known 64-bit keys to the numbers 0 to n - 1, each to its own.

    Keys fall into small groups. Each group of two or more, largest first, stores the
    first seed that sends all its keys to free places; the keys that are alone in
    their group then take the places left, stored as negative numbers.
    """

    def __init__(self, keys: np.ndarray):
        self.n = len(keys)
        self.seeds = np.zeros(max(1, -(-self.n // 3)), dtype=np.int64)
        hashes = mix(keys.astype(np.uint64))
        group = (hashes % np.uint64(len(self.seeds))).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=len(self.seeds))
        firsts = np.cumsum(sizes) - sizes
        taken = np.zeros(self.n, dtype=bool)
        for g in np.argsort(-sizes, kind="stable"):
            own = hashes[order[firsts[g] : firsts[g] + sizes[g]]]
            if len(own) < 2:
                break
            seed = 0
            while True:
                seeds = np.arange(seed, seed + 64, dtype=np.uint64)
                places = np.sort(self._place(own[None, :], seeds[:, None]), axis=1)
                good = ~taken[places].any(axis=1) & (places[:, 1:] != places[:, :-1]).all(axis=1)
                if good.any():
                    hit = int(good.argmax())
                    taken[places[hit]] = True
                    self.seeds[g] = seed + hit
                    break
                seed += 64
        self.seeds[np.flatnonzero(sizes == 1)] = -1 - np.flatnonzero(~taken)

    def _place(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(hashes + (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.n)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix(keys.astype(np.uint64))
        seeds = self.seeds[(hashes % np.uint64(len(self.seeds))).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._place(hashes, np.maximum(seeds, 0).astype(np.uint64)))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets))


# -- writing -----------------------------------------------------------------------------


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every document of ``docs`` (``doc_id``, ``text``), each with ``end_id`` after it.

    A null text counts as empty. Documents without an id come first; the index leaves them
    out. Rows with one id are all kept, and the index finds them all. Other columns are ignored.
    """
    spark = docs.sparkSession

    def write_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, rows, row, total = token_bytes(tokenizer), [], 0, 0
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id) < 2**16 else 4
        shard, path, ends = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}", []
        files, where = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(where), recursive=True)
        with files.open_output_stream(f"{where}.ids") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = np.append(np.frombuffer(encoder.encode(text), dtype="<u4"), end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    total += len(ids)
                    ends.append(total)
                    rows.append((shard, path, width, row, doc_id, len(ids)))
                    row += 1
                if rows:
                    yield pd.DataFrame(rows, columns=["shard", "file", "width", "row", "doc_id", "n_tokens"]).astype(
                        {"doc_id": "Int64"}
                    )
                    rows = []
        write_file(f"{path}.ends", np.array(ends, dtype="<u8").tobytes())

    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        # A second key lets an id that very many rows share span several shards.
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInPandas(write_shard, ROW_SCHEMA).write.parquet(f"{folder}/rows")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/rows")
    shards = rows.groupBy("shard", "file", "width").agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("docs"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards.withColumn("first_id", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/shards")

    # One extent for each id and shard: repeated ids lie next to each other.
    extents = rows.where("doc_id is not null").groupBy("doc_id", "shard").agg(
        F.min("row").alias("row"), F.count("*").alias("docs")
    )
    buckets = max(1, -(-rows.count() // BUCKET_KEYS))

    def write_bucket(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "shard"], ignore_index=True)
        keys, first = np.unique(group["doc_id"].to_numpy(), return_index=True)
        perfect = PerfectHash(keys)
        slot = perfect(keys)
        at, prints = np.zeros((len(keys), 2), dtype=np.int64), np.zeros(len(keys), dtype=np.uint32)
        at[slot] = np.stack([first, np.append(first[1:], len(group))], axis=1)
        prints[slot] = fingerprints(keys)
        path = f"{folder}/{uuid.uuid4().hex}.index"
        write_file(path, pickle.dumps((perfect, prints, at, group[["shard", "row", "docs"]].to_numpy())))
        return pd.DataFrame({"bucket": [int(group["bucket"].iloc[0])], "path": [path], "buckets": [buckets]})

    extents.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(
        write_bucket, "bucket long, path string, buckets long"
    ).write.parquet(f"{folder}/buckets")


# -- reading -----------------------------------------------------------------------------


def find(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Where the documents with the ids in ``keys.doc_id`` lie: ``doc_id, shard, row, docs``.

    Each id is looked up in constant time; ids that the store doesn't hold, and null ids, give no row.
    """
    index = spark.read.schema("bucket long, path string, buckets long").parquet(f"{folder}/buckets")
    some = index.select("buckets").first()
    buckets = some.buckets if some else 1

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = (None, None)
        for batch in batches:
            for path, group in batch.groupby("path"):
                if opened[0] != path:
                    opened = (path, pickle.loads(read_file(path)))
                perfect, prints, at, extents = opened[1]
                ids = group["doc_id"].to_numpy()
                slot = perfect(ids)
                known = prints[slot] == fingerprints(ids)
                first, last = at[slot[known]].T
                n = last - first
                rows = extents[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
                yield pd.DataFrame(
                    {"doc_id": np.repeat(ids[known], n), "shard": rows[:, 0], "row": rows[:, 1], "docs": rows[:, 2]}
                )

    return (
        keys.where("doc_id is not null").select("doc_id").distinct()
        .withColumn("bucket", _bucket(buckets))
        .join(index.select("bucket", "path"), "bucket")
        .select("doc_id", "path").repartition("path").sortWithinPartitions("path")
        .mapInPandas(look_up, "doc_id long, shard long, row long, docs long")
    )


def read_documents(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """The ids of the documents at ``places`` (``doc_id, shard, row, docs``), read shard by shard.

    Returns ``doc_id``, ``start`` (ids of all documents before it in the store) and ``ids`` (unsigned
    32-bit little-endian).
    """
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", "width", "first_id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, source, ends = None, None, None
        for batch in batches:
            out, held = [], 0
            for p in batch.itertuples(index=False):
                if opened != p.file:
                    files, where = fs.FileSystem.from_uri(f"{p.file}.ids")
                    source, opened = files.open_input_file(where), p.file
                    ends = np.frombuffer(b"\0" * 8 + read_file(f"{p.file}.ends"), dtype="<u8").astype(np.int64)
                for row in range(p.row, p.row + p.docs):
                    first, last = int(ends[row]), int(ends[row + 1])
                    raw = source.read_at((last - first) * p.width, first * p.width)
                    ids = np.frombuffer(raw, dtype=f"<u{p.width}").astype("<u4").tobytes()
                    out.append((p.doc_id, p.first_id + first, ids))
                    held += len(ids)
                    if held > 1 << 24:
                        yield pd.DataFrame(out, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                        out, held = [], 0
            yield pd.DataFrame(out, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    return (
        places.join(shards, "shard").repartition("file").sortWithinPartitions("file", "row")
        .mapInPandas(read, "doc_id long, start long, ids binary")
    )


def read_all(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents with the ids in ``keys.doc_id``, through the index, and those stored without an id."""
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{folder}/rows")
    nameless = rows.where("doc_id is null").select("doc_id", "shard", "row", F.lit(1).cast("long").alias("docs"))
    return read_documents(spark, folder, find(spark, folder, keys).unionByName(nameless))


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token store and read every one back: place, length and CRC of its ids."""
    docs, folder = table(spark, data_dir, "documents"), new_folder(spark, "token-store")
    write_store(docs, folder, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)

    return read_all(spark, folder, docs.select("doc_id")).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
