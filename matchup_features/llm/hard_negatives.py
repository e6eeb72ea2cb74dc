"""Mine hard negatives: rows of another label that score almost as high with an anchor as its own positives.

The index is a tree. Each inner node has a few split points, and a row belongs to the one it lies nearest to. Each split
point also keeps the least and greatest distance to the rows of every sibling. Scores are inner products; with one
more coordinate that gives all rows the same length, a range of scores is a ring around the anchor. A subtree is left
out if some split point shows that none of its rows can lie in the ring. What remains is searched completely, so the
results are exact.

Split points come from a bounded sample, which also gives each anchor a first bound on its scores. The tree is thus
small enough to share with all tasks. Rows are stored in blocks of bounded size, several for a large leaf, and every
block meets the anchors that need it, in packs. Where rows lie too evenly for any subtree to be left out, all blocks
meet all anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchup_features.llm.blocks import group_starts
from matchup_features.sources.workspace import scratch_folder, stored

SCALE = 256
# Rows that the split points are chosen from, and split points per node.
SAMPLE, SPLITS = 8192, 8
# A node is split while it is expected to hold more rows; a leaf with more than BLOCK_ROWS has several blocks.
LEAF_ROWS, BLOCK_ROWS = 16_384, 16_384
POSITIVES = NEGATIVES = 5
# Shares, in percent, of the positive's score that a negative may reach.
LEAST, MOST = 80, 100
# Scores are exact below this squared length.
LONGEST = 2.0**52
CELLS = 1 << 22
ANY_SCORE = 1 << 60


def row_type(size: int, *more: tuple) -> np.dtype:
    return np.dtype([("id", "<i8"), ("label", "<i8"), ("vector", "<i4", (size,)), *more])


def anchor_type(size: int, rings: int) -> np.dtype:
    """Each ring has bounds on the score and names the positive that it belongs to."""
    return row_type(size, *[(n, "<i8", (rings,)) for n in ("low", "high", "positive", "positive_score")])


class Index:
    """The tree: `children` holds the numbers of inner nodes, or ~number for a leaf."""

    def __init__(self, sample: np.ndarray, square: float, rows: int):
        self.sample, self.square, self.leaves = sample, square, 0
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        mixed = np.random.default_rng(0).permutation(len(sample))
        self.root = self._grow(self.lifted(sample["vector"][mixed]), max(16, LEAF_ROWS * len(sample) // max(rows, 1)))
        self.nearest = np.full((len(self.points), SPLITS, SPLITS), np.inf)
        self.farthest = np.full((len(self.points), SPLITS, SPLITS), -np.inf)
        self.sizes = np.full(self.leaves, rows)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more coordinate, all of the same length."""
        vectors = vectors.astype(np.float64)
        return np.c_[vectors, np.sqrt(np.maximum(self.square - (vectors**2).sum(axis=1), 0))]

    def distances(self, points: np.ndarray, lifted: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.square - 2 * points @ lifted.T, 0))

    def _grow(self, rows: np.ndarray, least: int) -> int:
        chosen, gap = [0], np.full(min(len(rows), 3 * SPLITS), np.inf)
        while len(rows) > least and len(chosen) < SPLITS:
            gap = np.minimum(gap, self.distances(rows[chosen[-1:]], rows[:len(gap)])[0])
            if gap.max() <= 1e-6 * self.square**0.5:
                break
            chosen.append(int(gap.argmax()))
        if len(chosen) == 1:
            self.leaves += 1
            return ~(self.leaves - 1)
        number = len(self.points)
        self.points.append(rows[chosen])
        self.children.append([])
        near = self.distances(rows[chosen], rows).argmin(axis=0)
        self.children[number] = [self._grow(rows[near == k], least) for k in range(len(chosen))]
        return number

    def walk(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """Each node that rows pass: its number (~number for a leaf), the rows, and their distances to its points."""
        lifted, open_ = self.lifted(vectors), [(self.root, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if node < 0:
                yield node, rows, None
                continue
            far = self.distances(self.points[node], lifted[rows])
            yield node, rows, far
            near = far.argmin(axis=0)
            open_ += [(child, rows[near == k]) for k, child in enumerate(self.children[node]) if (near == k).any()]

    def needed(self, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf that may hold rows in the rings of some anchors, and the places of these anchors."""
        vectors = anchors["vector"].astype(np.float64)
        own = (vectors**2).sum(axis=1) + self.square
        slack = 1e-6 * max(self.square, 1.0) ** 0.5
        outer, inner = (np.sqrt(np.maximum(own[:, None] - 2.0 * anchors[side], 0))[:, :, None, None] for side in ("low", "high"))
        holds = anchors["low"] <= anchors["high"]
        open_ = [(self.root, np.flatnonzero(holds.any(axis=1)))]
        while open_:
            node, who = open_.pop()
            if node < 0:
                yield ~node, who
                continue
            points, kids = self.points[node], self.children[node]
            away = np.sqrt(np.maximum(own[who, None] - 2 * vectors[who] @ points[:, :-1].T, 0))[:, None, :, None]
            nearest, farthest = (x[node, :len(kids), :len(kids)] for x in (self.nearest, self.farthest))
            meets = ((away + outer[who] + slack >= nearest)
                     & (np.maximum(away - outer[who], inner[who] - away) - slack <= farthest)).all(axis=2)
            meets = (meets & holds[who, :, None]).any(axis=1)
            open_ += [(child, who[meets[:, k]]) for k, child in enumerate(kids) if meets[:, k].any()]


def _scores(anchors: np.ndarray, rows: np.ndarray, square: float) -> np.ndarray:
    """Inner products; every sum stays within what the type represents exactly."""
    kind = np.float32 if square < 2**24 else np.float64
    return anchors["vector"].astype(kind) @ rows["vector"].astype(kind).T


def _slices(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    step = max(1, CELLS // max(len(rows), 1))
    return (anchors[at:at + step] for at in range(0, len(anchors), step))


def _fitting(anchors: np.ndarray, rows: np.ndarray, same_label: bool) -> np.ndarray:
    return ((anchors["label"][:, None] == rows["label"]) == same_label) & (anchors["id"][:, None] != rows["id"])


def tighten(anchors: np.ndarray, index: Index, same_label: bool, wanted: int) -> np.ndarray:
    """Raise the lower bound of each ring to the score of the last of `wanted` rows that the sample has in it."""
    if len(index.sample) < wanted:
        return anchors
    for part in _slices(anchors, index.sample):
        scores = np.where(_fitting(part, index.sample, same_label), _scores(part, index.sample, index.square), -np.inf)
        for ring in range(part["low"].shape[1]):
            inside = np.where(scores <= part["high"][:, ring, None], scores, -np.inf)
            last = np.partition(inside, -wanted, axis=1)[:, -wanted]
            part["low"][:, ring] = np.maximum(part["low"][:, ring], np.where(np.isfinite(last), last, -ANY_SCORE))
    return anchors


def best_in_rings(anchors: np.ndarray, rows: np.ndarray, square: float, same_label: bool,
                  wanted: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The best `wanted` rows in each ring: place of the anchor in its slice, the slice, ring, score and row id.

    `rows` are in order of id, so that the first of equal scores wins.
    """
    for part in _slices(anchors, rows):
        scores = _scores(part, rows, square)
        least = np.where(part["low"] <= part["high"], part["low"], ANY_SCORE).min(axis=1)
        who, row = np.nonzero((scores >= least[:, None]) & _fitting(part, rows, same_label))
        score = scores[who, row].astype(np.int64)
        order = np.lexsort([row, -score, who])
        who, row, score = who[order], row[order], score[order]
        for ring in range(part["low"].shape[1]):
            inside = np.flatnonzero((score >= part["low"][who, ring]) & (score <= part["high"][who, ring]))
            starts = group_starts(who[inside])
            place = np.arange(len(inside)) - np.repeat(starts, np.diff(np.r_[starts, len(inside)]))
            kept = inside[place < wanted]
            yield part[who[kept]], ring, score[kept], rows["id"][row[kept]]


def _whole(vectors: DataFrame, anchors: Column, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """id, label, anchor, vector (whole numbers) and square, for all rows that take part."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
            .select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
                    F.coalesce(anchors, F.lit(False)).alias("anchor"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
            .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x))
            .where(F.col("square") < LONGEST))


def _packed_rows(batch: pa.RecordBatch | pa.Table, size: int) -> np.ndarray:
    rows = np.zeros(batch.num_rows, row_type(size))
    rows["id"], rows["label"] = batch["id"].to_numpy(), batch["label"].to_numpy()
    if batch.num_rows:
        rows["vector"] = np.frombuffer(b"".join(batch["vector"].to_pylist()), np.int32).reshape(-1, size)
    return rows


def _place(rows: DataFrame, index: Index, size: int) -> DataFrame:
    """id, label, anchor, leaf, and vector as 32-bit integers; shorter vectors end in zeros."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, size), np.int32)
            lists = batch.column(3)
            lengths = np.diff(lists.offsets.to_numpy())
            vectors[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            leaf = np.zeros(batch.num_rows, np.int32)
            for node, who, _ in shared.value.walk(vectors):
                if node < 0:
                    leaf[who] = ~node
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(leaf), pa.array([v.tobytes() for v in vectors], pa.binary())],
                names=["id", "label", "anchor", "leaf", "vector"])

    return rows.drop("square").mapInArrow(place, "id bigint, label bigint, anchor boolean, leaf int, vector binary")


def _measure(placed: DataFrame, index: Index, size: int) -> None:
    """Fill in the index: the distance ranges of all rows, and the number of rows per leaf."""
    shared = placed.sparkSession.sparkContext.broadcast(index)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        low, high, sizes = np.full_like(tree.nearest, np.inf), np.full_like(tree.farthest, -np.inf), np.zeros_like(tree.sizes)
        for batch in batches:
            for node, who, far in tree.walk(_packed_rows(batch, size)["vector"]):
                if node < 0:
                    sizes[~node] += len(who)
                    continue
                near = far.argmin(axis=0)
                for kid in np.unique(near):
                    those = far[:, near == kid]
                    low[node, :len(far), kid] = np.minimum(low[node, :len(far), kid], those.min(axis=1))
                    high[node, :len(far), kid] = np.maximum(high[node, :len(far), kid], those.max(axis=1))
        cells, leaves = np.flatnonzero(np.isfinite(low)), np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[cells, ~leaves]), pa.array(np.r_[low.ravel()[cells], np.zeros(len(leaves))]),
             pa.array(np.r_[high.ravel()[cells], np.zeros(len(leaves))]), pa.array(np.r_[np.zeros(len(cells), int), sizes[leaves]])],
            names=["cell", "low", "high", "n"])

    found = (placed.mapInArrow(ranges, "cell bigint, low double, high double, n bigint").groupBy("cell")
             .agg(F.min("low"), F.max("high"), F.sum("n")).collect())
    index.sizes[:] = 0
    for cell, low, high, n in found:
        if cell < 0:
            index.sizes[~cell] = n
        else:
            index.nearest.flat[cell], index.farthest.flat[cell] = low, high


def _blocks(placed: DataFrame, parts: np.ndarray, size: int) -> DataFrame:
    """leaf, part, rows: the distinct rows of each block, in order of id."""
    def pack(rows: pa.Table) -> pa.Table:
        block = _packed_rows(rows, size)
        block = np.unique(block.view(np.dtype((np.void, block.itemsize)))).view(block.dtype)
        block = block[np.argsort(block["id"], kind="stable")]
        return pa.table({"leaf": rows["leaf"][:1], "part": rows["part"][:1], "rows": pa.array([block.tobytes()], pa.binary())})

    per_leaf = F.element_at(F.lit(parts.tolist()), F.col("leaf") + 1)
    return (placed.select("id", "label", "leaf", "vector", F.pmod(F.xxhash64("id"), per_leaf).cast("int").alias("part"))
            .groupBy("leaf", "part").applyInArrow(pack, "leaf int, part int, rows binary"))


def _search(anchors: DataFrame, blocks: DataFrame, index: Index, parts: np.ndarray, size: int, rings: int,
            same_label: bool, wanted: int) -> DataFrame:
    """anchor_id, positive_id, positive_score, score, id: the best rows in each ring of each anchor.

    `anchors` has id, label, vector and the arrays low, high, positive and positive_score, one entry per ring.
    """
    shared, kind, square = anchors.sparkSession.sparkContext.broadcast(index), anchor_type(size, rings), index.square

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows, kind)
            plain = _packed_rows(batch, size)
            for name in plain.dtype.names:
                found[name] = plain[name]
            for name in kind.names[3:]:
                found[name] = batch[name].flatten().to_numpy().reshape(-1, rings)
            found = tighten(found, shared.value, same_label, wanted)
            for leaf, who in shared.value.needed(found):
                n = int(parts[leaf])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([leaf] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array([found[who].tobytes()] * n, pa.binary())],
                    names=["leaf", "part", "anchors"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for who, rows in zip(batch.column(0), batch.column(1)):
                who, rows = np.frombuffer(who.as_buffer(), kind), np.frombuffer(rows.as_buffer(), row_type(size))
                for anchor, ring, score, found in best_in_rings(who, rows, square, same_label, wanted):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.ascontiguousarray(x)) for x in (
                            anchor["id"], anchor["positive"][:, ring], anchor["positive_score"][:, ring], score, found)],
                        names=["anchor_id", "positive_id", "positive_score", "score", "id"])

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    # Anchors are copied to all blocks that they need, far more than Spark expects of them: neither side is broadcast.
    return (anchors.mapInArrow(pack, "leaf int, part int, anchors binary").join(blocks.hint("merge"), ["leaf", "part"])
            .select("anchors", "rows")
            .mapInArrow(search, "anchor_id bigint, positive_id bigint, positive_score bigint, score bigint, id bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted))


def mine(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for all rows where `anchors` holds.

    Components become whole numbers, floor(SCALE * x), and a score is the inner product of two vectors. An anchor's
    positives are the best `positives` other rows of its label. Each is given the best `negatives` rows of other
    labels that score between `LEAST` and `MOST` percent of its score, if there are any. Equal scores go by id.

    Rows with a NULL id, label, vector or component, or one that isn't finite, take no part, nor do vectors whose
    squared length reaches `LONGEST`. Shorter vectors end in zeros. Repeated rows count once; where an anchor's id
    repeats with other content, the row with the largest label and vector is the anchor.
    """
    spark = vectors.sparkSession
    rows = _whole(vectors, anchors, id_column, vector_column, label_column)
    count, square, size = rows.agg(F.count("*"), F.max("square"), F.max(F.size("vector"))).first()
    square, size = max(square or 0.0, 1.0), max(size or 0, 1)
    chosen = (rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 31)) < (1 << 31) * SAMPLE // max(count, 1))
              .select("id", "label", "vector").limit(2 * SAMPLE).toArrow())
    sample = np.zeros(chosen.num_rows, row_type(size))
    sample["id"], sample["label"] = chosen["id"].to_numpy(), chosen["label"].to_numpy()
    for at, vector in enumerate(chosen["vector"].to_pylist()):
        sample["vector"][at, :len(vector)] = vector
    index = Index(np.sort(sample, order="id"), square, count)

    placed = stored(_place(rows, index, size), scratch_folder(spark, "placed-vectors"))
    _measure(placed, index, size)
    parts = np.maximum(-(-index.sizes // BLOCK_ROWS), 1)
    blocks = stored(_blocks(placed, parts, size), scratch_folder(spark, "vector-blocks"))

    one = F.max(F.struct("label", "vector")).alias("row")
    own = placed.where("anchor").groupBy("id").agg(one).select("id", "row.label", "row.vector")
    ring = {"low": -ANY_SCORE, "high": ANY_SCORE, "positive": 0, "positive_score": 0}
    nearest = stored(_search(own.select("*", *[F.array(F.lit(v).cast("bigint")).alias(k) for k, v in ring.items()]),
                             blocks, index, parts, size, 1, True, positives), scratch_folder(spark, "positives"))
    # Anchors with fewer positives get rings that hold no score.
    empty = F.struct(F.lit(0).cast("int").alias("rank"), F.lit(0).cast("bigint").alias("id"), F.lit(-1).cast("bigint").alias("score"))
    listed = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    rings = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.slice(F.concat(listed, F.array_repeat(empty, positives)), 1, positives).alias("p"))
    bounds = {"low": lambda p: F.ceil(p["score"] * LEAST / 100), "high": lambda p: F.floor(p["score"] * MOST / 100),
              "positive": lambda p: p["id"], "positive_score": lambda p: p["score"]}
    found = _search(own.join(rings, "id").select("id", "label", "vector", *[F.transform("p", f).alias(k) for k, f in bounds.items()]),
                    blocks, index, parts, size, positives, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
