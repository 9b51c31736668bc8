"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact confirmation.

Documents with equal shingle sets share one *node*; what follows works on nodes.
Two nodes are candidates if they agree in a band of their signatures. Bands
shared by two nodes give single pairs. Nodes in larger bands gather in clusters
around their most connected member, the hub: nearly all of a cluster links to it,
so only nodes that don't are compared with the rest. This finds the same
components as all pairs would, without ever writing them down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoferry.llm.components import components
from geoferry.llm.text import stored, words_of
from geoferry.operators.sizing import broadcast_if_small
from geoferry.session import ship_package
from geoferry.sources.tables import load_table

# At a likeness of 0.8 a pair agrees in none of the bands three times in a million.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
# Signatures are compared so many hashes at a time; a pair is given up when the
# posterior probability that it is similar enough falls below MISS.
BATCH, MISS = 32, 1e-6
# Clusters are compared in blocks of so many nodes.
BLOCK = 256
_SEEDS = np.random.default_rng(7)
_SCALE = (_SEEDS.integers(0, 1 << 32, HASHES, np.uint64) | 1).astype(np.uint32)[:, None]
_SHIFT = _SEEDS.integers(0, 1 << 32, HASHES, np.uint64).astype(np.uint32)[:, None]


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``width`` words; fewer words count as one run."""
    from xxhash import xxh3_64_intdigest

    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for at in range(width):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[at:at + len(runs)]
    runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return np.unique(runs ^ (runs >> np.uint64(30)))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (_SCALE * low[at:at + 2048] + _SHIFT).min(1), out=least)
    return least


def pack_set(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each hash, in order; enough to tell the runs of two documents apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


@cache
def fewest_matches(percent: int) -> np.ndarray:
    """For each batch, the matches below which a pair is given up.

    With every likeness equally probable beforehand, the posterior after m of n
    matches is a beta distribution, whose upper tail is a binomial sum.
    """
    p, fewest = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail = np.cumsum([comb(n + 1, i) * p**i * (1 - p) ** (n + 1 - i) for i in range(n + 1)])
        fewest.append(int(np.searchsorted(tail, MISS)))
    return np.array(fewest)


def promising(one: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Indices of the signatures in ``others`` that stay likely to be similar to ``one``, batch after batch."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for step, fewest in enumerate(fewest_matches(percent)):
        part = slice(step * BATCH, (step + 1) * BATCH)
        matches = matches + (others[alive, part] == one[part]).sum(1)
        keep = matches >= fewest
        alive, matches = alive[keep], matches[keep]
    return alive


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def sketches(docs: DataFrame, width: int, whole_sets: bool = False) -> DataFrame:
    """``doc_id, n_shingles, node, signature`` of whole texts; no node for an empty set.

    The last column is ``bands`` (one key for each) or ``shingles``, the packed set.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = np.array([0x9E3779B97F4A7C15 * (i + 1) % (1 << 64) | 1 for i in range(ROWS)], np.uint64)
        for batch in batches:
            for few in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                rows = []
                for text in few["text"]:
                    found = shingle_hashes(text.as_py(), width)
                    if not len(found):
                        rows.append((0, None, None, None))
                        continue
                    least = min_hashes(found)
                    node = int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                    head = len(found), node, least.astype(np.uint8).tobytes()
                    if whole_sets:
                        rows.append((*head, pack_set(found)))
                        continue
                    keys = (least.reshape(BANDS, ROWS) * mix).sum(1, dtype=np.uint64) ^ np.arange(BANDS, dtype=np.uint64)
                    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                    rows.append((*head, keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [few["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                    ["doc_id", "n_shingles", "node", "signature", last])

    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary() if whole_sets else pa.list_(pa.int64())]
    last, last_type = ("shingles", "binary") if whole_sets else ("bands", "array<long>")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sketch, f"doc_id {id_type}, n_shingles long, node long, signature binary, {last} {last_type}")


def _hub_links(percent: int):
    """Compare each node of a cluster with the hub, whose row comes first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, hub_signature, hub_set = None, None, None
        for batch in batches:
            out = []
            for hub, chunk, first, node, signature, shingles in zip(*(batch[i].to_pylist() for i in range(6))):
                signature = np.frombuffer(signature, np.uint8)
                if (hub, chunk) != block:
                    block, hub_signature, hub_set = (hub, chunk), signature, unpack_set(shingles)
                if node != hub:
                    near = len(promising(hub_signature, signature[None], percent))
                    out.append((node, hub, bool(near and similar(hub_set, unpack_set(shingles), percent))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["node", "hub", "linked"])

    return compare


def _block_links(percent: int):
    """Compare the nodes that aren't linked to their hub (side 0) with all nodes of a block (side 1).

    Only links that join what was apart are returned.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, left, signatures, root = None, [], None, {}

        def top(x: int) -> int:
            while root.setdefault(x, x) != x:
                x = root[x]
            return x

        for batch in batches:
            out = []
            for hub, i, j, side, node, label, signature, shingles in zip(*(batch[c].to_pylist() for c in range(8))):
                if (hub, i, j) != block:
                    block, left, signatures, root = (hub, i, j), [], None, {}
                signature = np.frombuffer(signature, np.uint8)
                if not side:
                    left.append((node, signature, unpack_set(shingles)))
                    continue
                if not left:
                    continue
                if signatures is None:
                    signatures = np.stack([x[1] for x in left])
                own = None
                for at in promising(signature, signatures, percent):
                    other = left[at][0]
                    if other != node and top(other) != top(label):
                        own = unpack_set(shingles) if own is None else own
                        if similar(own, left[at][2], percent):
                            root[top(other)] = top(label)
                            out.append((other, node))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    return compare


def _block_pairs(percent: int):
    """Promising pairs of nodes outside a band's main cluster (side 0) with nodes of other clusters (side 1).

    A pair that shares several bands is returned in the first of them only.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, left, names, signatures = None, {}, [], None
        for batch in batches:
            out = []
            for band, i, j, side, node, hub, label, signature, bands, main in zip(
                    *(batch[c].to_pylist() for c in range(10))):
                if (band, i, j) != block:
                    block, left, signatures = (band, i, j), {}, None
                signature = np.frombuffer(signature, np.uint8)
                if not side:
                    left[node] = hub, label, signature, bands
                    continue
                if signatures is None:
                    names, signatures = list(left), np.stack([x[2] for x in left.values()]) if left else None
                for at in promising(signature, signatures, percent) if left else ():
                    other = left[names[at]]
                    # Two nodes that are both outside meet twice; the smaller one's turn counts.
                    if hub != other[0] and label != other[1] and (hub == main or node < names[at]):
                        if next(x for x, y in zip(bands, other[3]) if x == y) == band:
                            out.append((min(node, names[at]), max(node, names[at])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["a", "b"])

    return compare


def _pair_links(percent: int, exact: bool):
    """Keep pairs whose signatures are promising or, if ``exact``, whose sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                if exact:
                    keep.append(similar(unpack_set(one), unpack_set(other), percent))
                else:
                    keep.append(bool(len(promising(np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)[None], percent))))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _keep_pairs(pairs: DataFrame, nodes: DataFrame, column: str, percent: int) -> DataFrame:
    """The pairs that pass the test on ``column``: ``signature`` (promising) or ``shingles`` (similar)."""
    x = nodes.select(F.col("node").alias("a"), F.col(column).alias("x"))
    y = nodes.select(F.col("node").alias("b"), F.col(column).alias("y"))
    return (pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")
            .mapInArrow(_pair_links(percent, column == "shingles"), "a long, b long"))


def links(nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the same nodes as all links of at least ``percent`` likeness do.

    ``nodes`` has ``node, signature, bands`` and the ``doc_id`` of one document.
    Whole sets are made again for candidates only, far fewer than there are documents.
    """
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b")).where("n > 1")
    shared = stored(shared, "bands")
    pairs = stored(_keep_pairs(shared.where("n = 2").select("a", "b").distinct(), nodes, "signature", percent), "pairs")

    # Hubs: in each larger band the node that meets most others, over all its bands.
    mates = stored(banded.join(shared.where("n > 2").select("band", "n"), "band"), "mates")
    met = mates.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = mates.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("top"))
    placed = stored(mates.join(hubs, "band").groupBy("node").agg(F.max("top")["node"].alias("hub")), "clusters")

    wanted = placed.select("node").union(pairs.select("a")).union(pairs.select("b")).distinct()
    wanted = stored(wanted.join(nodes, "node").select("node", F.col("doc_id").alias("_doc_id")), "wanted")
    again = docs.join(broadcast_if_small(wanted.select("_doc_id").distinct(), F.lit(64)),
                      F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi")
    kept = stored(sketches(again, width, whole_sets=True).join(wanted.select("node"), "node", "left_semi")
                  .dropDuplicates(["node"]).select("node", "signature", "shingles"), "sets")

    sizes = placed.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    spread = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    members = placed.where("node <> hub").join(sizes, "hub").withColumn("chunk", spread)
    centres = sizes.select("hub", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.col("hub").alias("node"))
    rows = (members.select("hub", "chunk", F.lit(1).alias("place"), "node")
            .union(centres.select("hub", "chunk", F.lit(0), "node")).join(kept, "node")
            .select("hub", "chunk", "place", "node", "signature", "shingles"))
    tried = stored(rows.repartition("hub", "chunk").sortWithinPartitions("hub", "chunk", "place")
                   .mapInArrow(_hub_links(percent), "node long, hub long, linked boolean"), "hubs")
    direct = tried.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    # Nodes apart from their hub meet the rest of the cluster, block by block.
    apart = tried.where("not linked")
    lone = apart.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    grid = lone.join(sizes, "hub")
    left = (apart.join(grid, "hub").withColumn("i", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
            .select("hub", "i", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("j"), F.lit(0).alias("side"),
                    "node", F.col("node").alias("label")))
    right = (tried.join(grid, "hub").withColumn("j", spread)
             .select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), "j", F.lit(1).alias("side"),
                     "node", F.when(F.col("linked"), F.col("hub")).otherwise(F.col("node")).alias("label")))
    blocks = (left.union(right.select("hub", "i", "j", "side", "node", "label")).join(kept, "node")
              .select("hub", "i", "j", "side", "node", "label", "signature", "shingles"))
    within = (blocks.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j", "side")
              .mapInArrow(_block_links(percent), "a long, b long"))

    # Nodes of one band that went to different clusters: those outside the band's main cluster meet the others.
    labels = tried.select("node", "hub", F.when(F.col("linked"), F.col("hub")).otherwise(F.col("node")).alias("label"))
    labels = labels.union(sizes.select("hub", "hub", "hub"))
    main = hubs.select("band", F.col("top")["node"].alias("node")).join(placed, "node").select("band", F.col("hub").alias("main"))
    seated = mates.select("band", "node").join(labels, "node").join(main, "band")
    cells = seated.groupBy("band").agg(F.ceil(F.count_if(F.col("hub") != F.col("main")) / BLOCK).cast("int").alias("parts"),
                                       F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks")).where("parts > 0")
    here = seated.join(cells, "band")
    outside = (here.where("hub <> main").withColumn("i", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
               .select("band", "i", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("j"), F.lit(0).alias("side"), "node", "hub", "label", "main"))
    others = (here.withColumn("j", spread)
              .select("band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("i"), "j", F.lit(1).alias("side"), "node", "hub", "label", "main"))
    meeting = (outside.union(others.select("band", "i", "j", "side", "node", "hub", "label", "main")).join(nodes.select("node", "signature", "bands"), "node")
               .select("band", "i", "j", "side", "node", "hub", "label", "signature", "bands", "main"))
    across = stored(meeting.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "side")
                    .mapInArrow(_block_pairs(percent), "a long, b long"), "pairs")
    return direct.union(within).union(_keep_pairs(pairs.union(across), kept, "shingles", percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for documents with ``doc_id, text``.

    Texts are compared by their distinct runs of ``width`` words, A-Z in lower
    case. Two documents are linked if the runs they share are at least
    ``percent`` of all their runs; the component is named by the smallest id
    that can be reached over links. Texts without words, null ones included,
    have no runs and are linked with nothing. Repeated rows and rows with a null id are
    linked like others; a component of null ids alone has a null name. Other
    columns are ignored; an empty table gives no rows.
    """
    found = stored(sketches(docs, width), "sketches")
    nodes = stored(found.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "nodes")
    roots = components(links(nodes, docs, width, percent))
    # Documents without runs stand alone, by their own id.
    rooted = (found.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    names = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(names, "root", "left").withColumn(
        "component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    return named.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 80 % of their word pairs."""
    return near_duplicates(load_table(spark, tables, "documents"), width=2)
