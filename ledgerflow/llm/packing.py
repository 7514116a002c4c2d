"""Packing token sequences of documents into windows of one length with little padding.

Every document is encoded, ended with an end id and cut into whole windows and a
remainder. The remainders are packed by minimum bin slack: a window starts with
the longest remainder left, and a subset-sum program over bitsets finds, among all
multisets of the other lengths, one whose sum comes closest to the free space. The
same multiset fills further windows as long as its lengths last.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table
from ledgerflow.llm.token_bytes import token_bytes

GROUP_PIECES = 32_768
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def closest_fill(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """The multiset of available lengths whose sum is the largest not above ``room``.

    ``counts[n]`` is how many pieces of length n are left. Returns (length, times)
    pairs. Bit s of ``reach`` tells that some multiset of the lengths seen so far has
    the sum s; walking back through its earlier values recovers the counts.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, times = min(int(counts[length]), room // length), 1
        while left:
            times = min(times, left)
            wider = (reach | (reach << (length * times))) & mask
            if wider != reach:
                steps.append((length, times, reach))
                reach = wider
            left -= times
            times *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return list(chosen.items())


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window number and the offset in it of each piece; no length is above ``window``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=window + 1)
    next_piece = np.cumsum(counts) - counts
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, longest = 0, window
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return number, offset
        counts[longest] -= 1
        chosen = dict(closest_fill(counts, window - longest))
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(int(counts[n]) // k for n, k in chosen.items())
        numbers, at = np.arange(windows, windows + repeats), 0
        for n, k in chosen.items():
            pieces = order[next_piece[n] : next_piece[n] + k * repeats]
            number[pieces] = np.repeat(numbers, k)
            offset[pieces] = at + n * np.tile(np.arange(k), repeats)
            next_piece[n] += k * repeats
            counts[n] -= k * repeats
            at += n * k
        windows += repeats


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """One row per piece of every document: where it starts, its length and the CRC of its ids."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_bytes(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECE_SCHEMA)


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """Place every id of ``docs`` (``doc_id``, ``text``) in a sequence of at most ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``, gapless from 0
    in each sequence. Pieces are packed in groups of about ``GROUP_PIECES``, dealt evenly
    whatever the documents are, so only the last window or two of a group have padding.
    A null or empty text is its end id alone; null and repeated ids are kept, each row is
    a document of its own; other columns are ignored; no rows give no rows.
    """
    pieces = staged(
        cut_documents(docs, tokenizer, end_id, window).withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        number, group["offset"] = pack_lengths(group["length"].to_numpy(), window)
        group["sequence_id"] = group["dealt"] * 2**32 + number
        return group.drop(columns=["dealt", "piece"]).astype({"doc_id": "Int64"})

    return (
        pieces.withColumn("dealt", F.pmod("piece", F.lit(groups)))
        .groupBy("dealt")
        .applyInPandas(place, f"{PIECE_SCHEMA}, offset long, sequence_id long")
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), end_id=1)
