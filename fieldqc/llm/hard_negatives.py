"""Hard negatives for contrastive training, mined with cover trees over all vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldqc.llm.best_rows import BestRows
from fieldqc.llm.texts import let_workers_import, stored

# Vectors under one tree, and under one of its leaves.
TREE_ROWS = 4096
LEAF_ROWS = 256
# Anchors searched for at one time: they and their windows are sent to every task.
ANCHOR_ROWS = 16384
# Windows compared with a leaf at one time.
WINDOW_ROWS = 4096
LOWEST = -(1 << 62)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; floating point is exact while sums stay under 2**53."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _cover(points: np.ndarray) -> list[tuple[int, np.ndarray, float]]:
    """Leaves of a cover tree over points of equal norm, as (centre, member rows, covering radius).

    Each node's rows are covered by balls of half its radius, whose centres lie
    further apart than that, until a node is small or all its rows are equal.
    Small balls of one node share leaves, so that a leaf is worth opening.
    """
    norm = float((points[0] ** 2).sum())

    def away_from(centre: int, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (norm - points @ points[centre]), 0))[rows]

    leaves: list[tuple[int, np.ndarray, float]] = []
    nodes = [(0, np.arange(len(points)))]
    while nodes:
        centre, rows = nodes.pop()
        away = away_from(centre, rows)
        radius = float(away.max())
        # Different vectors of whole numbers are at least 1 apart.
        if len(rows) <= LEAF_ROWS or radius < 0.5:
            leaves.append((centre, rows, radius))
            continue
        small: list[np.ndarray] = []
        while len(rows):
            near = away <= radius / 2
            if near.sum() > LEAF_ROWS // 2:
                nodes.append((centre, rows[near]))
            else:
                small.append(rows[near])
            rows = rows[~near]
            if small and (not len(rows) or sum(map(len, small)) > LEAF_ROWS // 2):
                members = np.concatenate(small)
                leaves.append((int(members[0]), members, float(away_from(int(members[0]), members).max())))
                small = []
            if len(rows):
                centre = int(rows[0])
                away = away_from(centre, rows)
    return leaves


class _Tree:
    """A cover tree over vectors of one label, each longer by one component that gives all of them the same norm.

    With equal norms, nearer vectors have larger inner products, so a leaf's
    covering radius bounds the products of all its members.
    """

    def __init__(self, vectors: np.ndarray, leaves: list[tuple[int, np.ndarray, float]]):
        self.vectors, self.leaves = vectors, leaves
        self.norm = float((vectors ** 2).sum(axis=1).max())

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product of every anchor with any member of every leaf."""
        size = (anchors ** 2).sum(axis=1)[:, None] + self.norm
        centres = self.vectors[[c for c, _, _ in self.leaves]]
        away = np.sqrt(np.maximum(size - 2.0 * _products(anchors, centres), 0))
        radii = np.array([r for _, _, r in self.leaves])
        slack = 1 + 1e-9 * size
        return (size - (away + radii) ** 2) / 2 - slack, (size - np.maximum(away - radii, 0) ** 2) / 2 + slack


def _augmented(vectors: np.ndarray) -> np.ndarray:
    norms = (vectors ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(norms.max() - norms)])


def _search(tree: _Tree, ids: pa.Array, anchors: np.ndarray, window_anchor: np.ndarray, low: np.ndarray, high: np.ndarray,
            windows: np.ndarray, best: BestRows, codes: np.ndarray, own: np.ndarray) -> None:
    """Offer the members whose product with a window's anchor lies in the window, but for those with the anchor's own code.

    The leaf with the best bound is opened first. A leaf is skipped for every
    window that it lies outside of, or in which it can't beat what was found.
    """
    least, most = tree.bounds(anchors)
    for leaf in np.argsort(-most.max(axis=0), kind="stable"):
        members = tree.leaves[leaf][1]
        needed = np.maximum(low, best.floor[windows])
        reached = np.flatnonzero((np.minimum(most[window_anchor, leaf], high) >= needed) & (least[window_anchor, leaf] <= high))
        for start in range(0, len(reached), WINDOW_ROWS):
            some = reached[start:start + WINDOW_ROWS]
            used, place = np.unique(window_anchor[some], return_inverse=True)
            scores = _products(anchors[used], tree.vectors[members])[place]
            fits = (scores >= needed[some, None]) & (scores <= high[some, None]) & (own[window_anchor[some], None] != codes[members])
            if len(members) > best.k:
                ranked = np.where(fits, scores, LOWEST)
                fits &= ranked >= np.partition(ranked, -best.k, axis=1)[:, -best.k, None]
            window, column = np.nonzero(fits)
            best.add(windows[some[window]], scores[window, column], ids, members[column])
            full = fits.sum(axis=1) >= best.k
            if full.any():
                at = windows[some[full]]
                best.floor[at] = np.maximum(best.floor[at], np.where(fits[full], scores[full], -LOWEST).min(axis=1))


def _grow_trees(rows: DataFrame) -> DataFrame:
    """One row per tree: its label, ids, vectors, and leaves as centres, radii, sizes and members."""
    schema = T.StructType([
        rows.schema["label"], T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)), *T.StructType.fromDDL(
            "width int, vectors binary, centres binary, radii binary, sizes binary, members binary").fields])
    arrow = to_arrow_schema(schema)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = pa.table(batch.slice(start, TREE_ROWS))
                for label in part["label"].unique():
                    some = part.filter(pc.equal(part["label"], label)).combine_chunks()
                    vectors = _matrix(some["vector"].chunk(0))
                    leaves = _cover(_augmented(vectors))
                    yield pa.RecordBatch.from_pylist([{
                        "label": label.as_py(), "ids": some["id"].to_pylist(), "width": vectors.shape[1], "vectors": vectors.tobytes(),
                        "centres": np.array([c for c, _, _ in leaves], np.int64).tobytes(),
                        "radii": np.array([r for _, _, r in leaves]).tobytes(),
                        "sizes": np.array([len(m) for _, m, _ in leaves], np.int64).tobytes(),
                        "members": np.concatenate([m for _, m, _ in leaves]).astype(np.int64).tobytes()}], schema=arrow)

    return rows.select("label", "id", "vector").mapInArrow(grow, schema)


def _read_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Array, _Tree]]:
    for batch in batches:
        for n, row in enumerate(batch.select(["label", "width", "vectors", "centres", "radii", "sizes", "members"]).to_pylist()):
            members = np.split(np.frombuffer(row["members"], np.int64), np.cumsum(np.frombuffer(row["sizes"], np.int64))[:-1])
            leaves = list(zip(np.frombuffer(row["centres"], np.int64).tolist(), members, np.frombuffer(row["radii"]).tolist()))
            yield row["label"], batch.column("ids")[n].values, _Tree(np.frombuffer(row["vectors"]).reshape(-1, row["width"]), leaves)


def _best_of_windows(trees: DataFrame, anchors: list, window_anchor: np.ndarray, low: np.ndarray, high: np.ndarray,
                     same_label: bool, k: int) -> DataFrame:
    """``window, rank, id, score``: the ``k`` best rows of every window, from trees of the anchor's label or of all others."""
    id_type = trees.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("window", T.LongType()), T.StructField("score", T.LongType()), T.StructField("id", id_type)])
    arrow = to_arrow_schema(schema)
    sent = trees.sparkSession.sparkContext.broadcast((
        _matrix(pa.array([a["vector"] for a in anchors], pa.list_(pa.float64()))), [a["label"] for a in anchors],
        pa.array([a["id"] for a in anchors], arrow.field("id").type), window_anchor, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, labels, own, window_anchor, low, high = sent.value
        best = BestRows(len(low), k, own.type, LOWEST)
        for label, ids, tree in _read_trees(batches):
            windows = np.flatnonzero(np.array([(other == label) == same_label for other in labels], bool)[window_anchor])
            if len(windows):
                used, place = np.unique(window_anchor[windows], return_inverse=True)
                coded = ids.dictionary_encode()
                itself = pc.index_in(own.take(pa.array(used)), value_set=coded.dictionary).fill_null(-1).to_numpy(zero_copy_only=False)
                _search(tree, ids, vectors[used], place, low[windows], high[windows], windows, best,
                        coded.indices.to_numpy(zero_copy_only=False), itself)
        rows = best.cut()
        yield from pa.table([rows["group"], rows["score"], rows["id"]], schema=arrow).to_batches()

    order = Window.partitionBy("window").orderBy(F.desc("score"), F.asc("id"))
    return trees.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _blocks(rows: DataFrame, size: int) -> Iterator[list]:
    block = []
    for row in rows.toLocalIterator():
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, scale: int = 256, row_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other labels that are clearly less near.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``. A score is the inner product with the
    anchor, of vectors whose components are multiplied by ``scale`` and rounded
    down, so it is a whole number and results are exact. An anchor's positives
    are its ``positives`` best other rows of its label. A negative's score lies
    between ``least_percent`` and ``most_percent`` of the positive's: nearer
    ones may be mislabelled, further ones teach little. Equal scores are ranked
    by ascending id.

    Cover trees over all rows are built once, in tasks, and stored. Anchors are
    then taken in blocks and searched for in every tree; only the best rows of
    each task meet in the final ranking.

    Rows with a null id, label or vector, or with any null, infinite or NaN
    component, take no part. Shorter vectors count as ending in zeros. Rows
    that share the anchor's id are never its positives; other repeated rows
    are ranked one by one. An anchor without positives or without rows in a
    window gives no row for it, and empty tables give an empty result. Other
    columns are only read by ``is_anchor``.
    """
    let_workers_import(rows.sparkSession)
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(rows[row_id].alias("id"), rows[label].alias("label"), rows[vector].cast("array<double>").alias("v"),
                         F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
    scaled = usable.select("id", "label", "is_anchor", F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    trees = stored(_grow_trees(scaled))

    names = "anchor_id {0}, positive_id {0}, positive_score long, window long".format(usable.schema["id"].dataType.simpleString())
    result = None
    for anchors in _blocks(scaled.where("is_anchor").select("id", "label", "vector"), ANCHOR_ROWS):
        everything = np.full(len(anchors), -LOWEST, np.int64)
        # At most `positives` rows per anchor of the block.
        near = _best_of_windows(trees, anchors, np.arange(len(anchors)), -everything, everything, True, positives).collect()
        score = np.array([p["score"] for p in near], np.int64)
        found = _best_of_windows(trees, anchors, np.array([p["window"] for p in near], np.int64),
                                 -(-least_percent * score // 100), most_percent * score // 100, False, negatives)
        pairs = rows.sparkSession.createDataFrame([(anchors[p["window"]]["id"], p["id"], p["score"], n) for n, p in enumerate(near)], names)
        block = found.join(F.broadcast(pairs), "window").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result = block if result is None else result.union(block)
    if result is None:
        kind = usable.schema["id"].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long")
    return result
