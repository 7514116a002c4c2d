"""Texts that share most of their word n-grams, found by a chosen-path similarity join.

Each text is the set of its n-grams of lower-case words, summarised by a sketch of
minimum hashes: two texts agree in each sketch value with a probability equal to their
Jaccard similarity. A run of the join starts with all texts in one node and splits it
again and again: a few positions of the sketch, drawn for the node, send each text to the
child node of its value there. Nodes with few texts are compared by brute force, and so
are nodes that hardly split because their texts are copies of each other. Similar texts
may part on the way, so independent runs are repeated until a pair at the threshold is
found with the recall asked for. Every candidate is then checked on its full n-gram sets.

Equal sets are collapsed before anything is compared. A pair is counted in one node only,
the least of those it meets in, so links are counted without listing pairs. Large nodes
are compared in tiles of a bounded number of texts, and a tile slice by slice, so the
memory of a task doesn't grow with a group of copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table
from ledgerflow.llm.text_arrays import mix, slices
from ledgerflow.operators.graph import connected_components

SKETCH = 64
NODE_TEXTS = 256
#: Texts per block of a large node. Up to SMALL_BLOCKS blocks are small; then blocks grow to the
#: larger size, which spares copies of the texts, and from there on their number grows.
BLOCK_TEXTS, MOST_BLOCK_TEXTS = 512, 2048
SMALL_BLOCKS = 32
SLICE_PAIRS = 200_000
_SEEDS = np.random.default_rng(11).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


# -- sets and sketches ---------------------------------------------------------------


def ngram_sets(texts: list[str], n: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's word n-grams, sorted; a shorter text is one n-gram."""
    for _, part in slices([t.lower() if t else "" for t in texts]):
        words, firsts = part.word_hashes, part.first_words
        if len(words) >= n:
            grams = sum((words[k : len(words) - n + 1 + k] * _PLACES[k] for k in range(n)), np.uint64(0))
            grams = mix(grams)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield mix((words[a:b] * _PLACES[: b - a]).sum(keepdims=True)) if b > a else words[:0]


def sketch(grams: np.ndarray) -> np.ndarray:
    least = np.full(SKETCH, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(grams), 4096):
        hashed = (grams[at : at + 4096, None] * _SEEDS) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=0).astype(np.uint32))
    return least.view(np.int32)


def summarise(docs: DataFrame, n: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_key, set_id, grams, sketch``; the last three null without words.

    ``set_id`` is a 128-bit digest of the set of n-grams.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for grams in ngram_sets(batch["text"].tolist(), n):
                if len(grams):
                    digest = np.array([grams.sum(), mix(grams ^ _PLACES[0]).sum()], dtype=np.uint64).tobytes()
                    rows.append((digest, (grams >> np.uint64(32)).astype("<u4").tobytes(), sketch(grams)))
                else:
                    rows.append((None, None, None))
            out = pd.DataFrame(rows, columns=["set_id", "grams", "sketch"])
            out["doc_id"], out["text_key"] = batch["doc_id"].astype("Int64"), batch["text_key"]
            yield out[["doc_id", "text_key", "set_id", "grams", "sketch"]]

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    return keyed.mapInPandas(
        run, "doc_id long, text_key long, set_id binary, grams binary, sketch array<int>"
    )


# -- chosen paths ------------------------------------------------------------------------


def runs_needed(threshold: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with the given probability.

    A node has 1 / threshold children per text on average: one, and sometimes a second.
    """
    second = 1 / threshold - 1
    step = (1 - second) * threshold + second * (1 - (1 - threshold) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - step**depth))


def children(members: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The child nodes of every text of every node: ``node, parent, set_id``."""
    second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < int(1000 * (1 / threshold - 1))
    place = F.pmod(F.xxhash64("node", F.lit("place")), F.lit(SKETCH)).cast("int")
    step = F.pmod(F.xxhash64("node", F.lit("step")), F.lit(SKETCH - 1)).cast("int") + 1
    places = F.when(second, F.array(place, (place + step) % SKETCH)).otherwise(F.array(place))
    joined = sketches if members is None else members.join(sketches, "set_id")
    return (
        joined.select("set_id", "sketch", F.col("node").alias("parent"), F.explode(places).alias("place"))
        .select(
            F.xxhash64("parent", "place", F.get("sketch", F.col("place"))).alias("node"), "parent", "set_id"
        )
    )


def bucket_texts(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Texts of the nodes to compare by brute force: ``node, size, set_id``.

    The deeper a node, the more likely two similar texts part on the way to it. So texts that are still in
    large nodes after the splits that the runs so far allow for get further runs, as many as their depth asks for.
    """
    sketches = sets.select("set_id", "sketch")
    found, done, depth = None, 0, 2
    while True:
        runs = runs_needed(threshold, recall, depth)
        buckets, reached, deep = split_nodes(sketches, range(done, runs), threshold, depth)
        found = buckets if found is None else found.unionByName(buckets)
        if deep is None:
            return found
        sketches, done, depth = sketches.join(deep, "set_id", "left_semi"), runs, reached


def split_nodes(sketches: DataFrame, runs: range, threshold: float, depth: int) -> tuple[DataFrame, int, DataFrame | None]:
    """The buckets of some runs, the splits they took, and the texts that took more than ``depth``, if any."""
    runs_of = F.explode(F.array(*[F.lit(r).cast("long") for r in runs]))
    found, splits, deep = None, 1, None
    frontier = children(None, sketches.withColumn("node", runs_of), threshold)
    while True:
        sizes = frontier.groupBy("node").agg(F.count("*").alias("size"), F.min("parent").alias("parent"))
        split = staged(frontier.drop("parent").join(sizes.where("size > 1"), "node"), "join-nodes")
        # A child that keeps over half of its parent's texts holds copies: splitting on won't part them.
        parents = split.select(F.col("node").alias("parent"), F.col("size").alias("parent_size")).distinct()
        if found is None:
            open_nodes = split.where(F.col("size") > NODE_TEXTS)
            found = split.where(F.col("size") <= NODE_TEXTS).select("node", "size", "set_id")
        else:
            split = split.join(earlier, "parent")
            done = (F.col("size") <= NODE_TEXTS) | (F.col("size") > F.col("parent_size") / 2)
            found = found.unionByName(split.where(done).select("node", "size", "set_id"))
            open_nodes = split.where(~done)
        if open_nodes.isEmpty():
            return found, splits, deep
        if splits == depth:
            deep = open_nodes.select("set_id").distinct()
        earlier = parents
        frontier = children(open_nodes.select("node", "set_id"), sketches, threshold)
        splits += 1


def tiles(texts: DataFrame) -> DataFrame:
    """Deal each node's texts into tiles that together bring every two of its texts together once."""
    small = F.least(F.lit(SMALL_BLOCKS), F.ceil(F.col("size") / BLOCK_TEXTS))
    blocks = F.greatest(small, F.ceil(F.col("size") / MOST_BLOCK_TEXTS)).cast("int")
    blocks = F.when(F.col("size") <= NODE_TEXTS, F.lit(1)).otherwise(blocks)
    return (
        texts.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("set_id", "node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "set_id", "block",
            (F.least("block", "other") * F.lit(2**32) + F.greatest("block", "other")).alias("tile"),
        )
    )


# -- comparing ------------------------------------------------------------------------------


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by node and tile, regrouped so that no tile is cut."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = batch.iloc[-1] if len(batch) else None
        open_rows = (batch["node"] == last["node"]) & (batch["tile"] == last["tile"]) if last is not None else []
        rest = batch[open_rows] if len(batch) else batch
        if len(batch) > len(rest):
            yield batch[~open_rows].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def candidate_pairs(rows: pd.DataFrame, least_equal: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one tile with similar sketches that meet in no lesser node, in slices."""
    node, tile, block = (rows[c].to_numpy() for c in ("node", "tile", "block"))
    same_block = tile >> 32 == tile % 2**32
    sketches = np.stack(rows["sketch"].to_numpy())
    most = max(map(len, rows["nodes"]))
    nodes = np.stack([np.pad(x, (0, most - len(x)), constant_values=x[0]) for x in rows["nodes"]])
    start = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (tile[1:] != tile[:-1])])
    end = np.repeat(np.r_[start[1:], len(rows)], np.diff(np.r_[start, len(rows)]))
    partners = end - np.arange(len(rows)) - 1  # the rows of its tile after each row
    edges = np.r_[0, np.cumsum(partners)]
    a = 0
    while a < len(rows):
        b = max(a + 1, int(np.searchsorted(edges, edges[a] + SLICE_PAIRS, "right")) - 1)
        n = partners[a:b]
        i = np.repeat(np.arange(a, b), n)
        j = i + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        keep = same_block[i] | (block[i] != block[j])
        i, j = i[keep], j[keep]
        keep = (sketches[i] == sketches[j]).sum(axis=1) >= least_equal
        i, j = i[keep], j[keep]
        earlier = np.zeros(len(i), dtype=bool)
        for k in range(most):
            own = nodes[i, k]
            earlier |= (own < node[i]) & (nodes[j] == own[:, None]).any(axis=1)
        yield i[~earlier], j[~earlier]
        a = b


def shared_grams(grams: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each of the sets at ``left`` shares with each of those at ``right``."""
    values, column = np.unique(np.concatenate(grams), return_inverse=True)
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)))
    width = max(256, min(8192, 2**23 // len(grams)))
    for at in range(0, len(values), width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(grams), min(width, len(values) - at)), dtype=np.float32)
        part[row[a:b], column[a:b] - at] = 1
        shared += part[left] @ part[right].T
    return shared


def join_roots(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give the components of each linked pair one root, the least; ``root`` holds that of every row."""
    while (root[x] != root[y]).any():
        a, b = root[x], root[y]
        least = np.minimum(a, b)
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        while (root[root] != root).any():
            root[:] = root[root]


def links(rows: pd.DataFrame, threshold: float, least_equal: int) -> pd.DataFrame:
    """For each text of each tile its number of links there and a text of its local component."""
    weight, count = rows["copies"].to_numpy(), np.zeros(len(rows), dtype=np.int64)
    root = np.arange(len(rows))
    grams = [np.unique(np.frombuffer(g, dtype="<u4")) for g in rows["grams"]]
    sizes = np.array([len(g) for g in grams])
    tile = np.cumsum(np.r_[0, (np.diff(rows["node"]) != 0) | (np.diff(rows["tile"]) != 0)])
    for i, j in candidate_pairs(rows, least_equal):
        edges = np.searchsorted(tile[i], np.unique(tile[i]))
        for a, b in zip(edges, np.r_[edges[1:], len(i)]):
            x, y = i[a:b], j[a:b]
            own, left, right = np.unique(np.r_[x, y]), np.unique(x), np.unique(y)
            shared = shared_grams([grams[k] for k in own], np.searchsorted(own, left), np.searchsorted(own, right))
            shared = shared[np.searchsorted(left, x), np.searchsorted(right, y)]
            similar = shared >= threshold * (sizes[x] + sizes[y] - shared) - 1e-9
            x, y = x[similar], y[similar]
            np.add.at(count, x, weight[y])
            np.add.at(count, y, weight[x])
            join_roots(root, x, y)
    out = pd.DataFrame({"set_id": rows["set_id"], "links": count, "linked": rows["set_id"].to_numpy()[root]})
    return out[count > 0]


def in_tiles(rows: DataFrame, run: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches):
            yield run(group)

    return rows.repartition("node", "tile").sortWithinPartitions("node", "tile").mapInPandas(each, schema)


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9999) -> DataFrame:
    """The class of near copies of each row of ``docs`` (``doc_id``, ``text``) and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    n-grams is at least ``threshold``; classes are the connected components. Returns one row
    per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``class_id`` (the least
    ``doc_id`` of the class) and ``links`` (other documents it is linked to, copies included).
    A null text or one without words has no links and is a class of its own; a text of fewer
    words is one n-gram. Repeated rows are copies of each other; a null id is no class id unless
    no other is there. Other columns are ignored; no rows give no rows.
    """
    # Sketches of similar pairs agree in fewer places than this once in about 10,000 pairs.
    least_equal = int(SKETCH * threshold - 4 * math.sqrt(SKETCH * threshold * (1 - threshold)))
    summary = staged(summarise(docs, words), "ngram-sets")
    some = summary.where("set_id is not null")
    sets = staged(
        some.groupBy("set_id").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("least_id"), F.max("sketch").alias("sketch")
        ),
        "sketches",
    )
    texts = bucket_texts(sets, threshold, recall)
    nodes = texts.groupBy("set_id").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    known = staged(sets.join(nodes, "set_id").drop("least_id"), "join-paths")
    dealt = tiles(texts)

    def meets(rows: pd.DataFrame) -> pd.DataFrame:
        used = np.zeros(len(rows), dtype=bool)
        for i, j in candidate_pairs(rows, least_equal):
            used[i] = used[j] = True
        return rows.loc[used, ["node", "tile", "block", "set_id"]]

    paired = staged(
        in_tiles(dealt.join(known, "set_id"), meets, "node long, tile long, block int, set_id binary"), "join-candidates"
    )
    # Merged at every size, so that the plan and its shuffled bytes grow in proportion.
    grams = (
        some.join(paired.select("set_id").distinct().hint("merge"), "set_id", "left_semi")
        .groupBy("set_id").agg(F.max("grams").alias("grams"))
    )
    linked = staged(
        in_tiles(
            paired.join(known, "set_id").join(grams, "set_id"),
            lambda rows: links(rows, threshold, least_equal),
            "set_id binary, links long, linked binary",
        ),
        "links",
    )
    components = connected_components(linked.select(F.col("set_id").alias("src"), F.col("linked").alias("dst")))
    least = (
        components.join(sets.select(F.col("set_id").alias("node"), "least_id"), "node")
        .groupBy("component").agg(F.min("least_id").alias("class_id"))
    )
    classes = (
        sets.select("set_id", "copies", "least_id")
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(least, "component", "left")
        .join(linked.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left")
        .select(
            "set_id",
            F.coalesce("class_id", "least_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return summary.select("doc_id", "text_key", "set_id").join(classes, "set_id", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the least id.

    Documents without links stay, among them those without words. Rows that repeat an id and
    its text count as one document.
    """
    classes = near_copy_classes(docs)
    gone = classes.where((F.col("links") > 0) & ~F.col("doc_id").eqNullSafe(F.col("class_id")))
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = F.xxhash64("text") == F.col("_key")
    kept = docs.join(gone, same & docs["doc_id"].eqNullSafe(gone["_id"]), "left_anti")
    return kept


def near_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copy_classes(table(spark, data_dir, "documents"))
