"""Near-duplicate embeddings within a label, by exact cosine similarity.

Unit vectors are turned to their principal axes, strongest first, and sorted
along the first one into blocks.  Two blocks are compared only if their ranges on
that axis come close enough.  Within a pair of blocks the leading coordinates are
multiplied first.  What the rest can add is at most the product of the two
remaining norms, so most pairs are out after a few coordinates; the others go on.

Equal vectors are compared once, and a pair of blocks reports link counts and a
spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.components import connected_components
from sparselearn.llm.tables import stored

#: Coordinates after which pairs that can't link any more are dropped.
STEPS = (8, 24)
#: Rows of a block compared at a time, which bounds the memory of a comparison.
STRIPE = 128


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length 1, short ones filled up with zeros."""
    values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts, ends = vectors.offsets.to_numpy()[:-1], vectors.offsets.to_numpy()[1:]
    rows = np.zeros((len(vectors), width))
    place = np.arange(ends[-1] - starts[0] if len(vectors) else 0) - np.repeat(starts - starts[:1], ends - starts)
    rows[np.repeat(np.arange(len(vectors)), ends - starts), place] = values[starts[0] : ends[-1]] if len(vectors) else 0
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of all ``embedding`` rows as columns, by falling variance."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(batch["embedding"], width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "value": total.ravel()})

    parts = vectors.select("embedding").mapInArrow(moments, "cell bigint, value double")
    cells = parts.groupBy("cell").agg(F.sum("value")).toArrow().sort_by("cell")
    _, axes = np.linalg.eigh(cells[1].to_numpy().reshape(width, width))
    return np.ascontiguousarray(axes[:, ::-1])


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of ``a`` and ``b`` with cosine of at least ``threshold``."""
    width, found = a.shape[1], []
    rest = {k: [np.linalg.norm(x[:, k:], axis=1) for x in (a, b)] for k in STEPS if k < width}
    for top in range(0, len(a), STRIPE):
        rows, done = a[top : top + STRIPE], min(STEPS[0], width)
        dots = rows[:, :done] @ b[:, :done].T
        if done < width:
            bound = np.outer(rest[done][0][top : top + STRIPE], rest[done][1])
            i, j = np.nonzero(dots + bound >= threshold - 1e-9)
        else:
            i, j = np.nonzero(dots >= threshold)
        if done < width and 4 * len(i) > dots.size:  # one product is cheaper now
            i, j = np.nonzero(rows @ b.T >= threshold)
            done = width
        sums = dots[i, j]
        for stop in (*(k for k in STEPS if done < k < width), width):
            if stop > done:
                sums = sums + np.einsum("ij,ij->i", rows[i, done:stop], b[j, done:stop])
                more = rest[stop][0][top + i] * rest[stop][1][j] + 1e-9 if stop < width else 0
                near = sums + more >= threshold
                i, j, sums, done = i[near], j[near], sums[near], stop
        found.append((i + top, j))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2


def spanning_labels(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest one it reaches over links i-j."""
    labels = np.arange(count)
    while True:
        low = np.minimum(labels[i], labels[j])
        new = labels.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _blocks(vectors: DataFrame, axes: np.ndarray, block_rows: int) -> DataFrame:
    """One row per block: its label, range on the first axis, and its vectors."""
    width = len(axes)

    @F.arrow_udf("double")
    def lead(embedding: pa.Array) -> pa.Array:
        return pa.array(unit_rows(embedding, width) @ axes[:, 0])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            changes = np.flatnonzero(np.diff(labels)) + 1
            runs = zip([0, *changes], [*changes, len(labels)])
            for a, b in ((s, min(s + block_rows, stop)) for start, stop in runs for s in range(start, stop, block_rows)):
                rows = batch.slice(a, b - a)
                turned = unit_rows(rows["embedding"], width) @ axes
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": labels[a : a + 1],
                        "low": turned[:, 0].min(keepdims=True),
                        "high": turned[:, 0].max(keepdims=True),
                        "nodes": [rows["node"].to_numpy().tobytes()],
                        "copies": [rows["copies"].to_numpy().tobytes()],
                        "vectors": [turned.tobytes()],
                    }
                )

    return (
        vectors.withColumn("label", F.col("label").cast("bigint"))
        .withColumn("lead", lead("embedding"))
        .repartitionByRange("label", "lead")
        .sortWithinPartitions("label", "lead")
        .select("label", "node", "copies", "embedding")
        .mapInArrow(cut, "label bigint, low double, high double, nodes binary, copies binary, vectors binary")
        .withColumn("block", F.monotonically_increasing_id())
    )


def _compare(pairs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Number of linked vectors, and a node to join, for each node of each pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            same = row["block"] == row["other_block"]
            nodes, copies, vectors = (
                [np.frombuffer(row[side + name], kind) for side in ("", "other_")]
                for name, kind in (("nodes", np.int64), ("copies", np.int64), ("vectors", np.float64))
            )
            a, b = (v.reshape(-1, width) for v in vectors)
            i, j = linked_pairs(a, b, threshold)
            if same:
                i, j = i[i != j], j[i != j]
            ids, links = np.concatenate(nodes), np.zeros(len(a) + len(b), np.int64)
            np.add.at(links, i, copies[1][j])
            if not same:
                np.add.at(links, j + len(a), copies[0][i])
            to = spanning_labels(len(ids), i, j if same else j + len(a))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"node": ids[linked], "links": links[linked], "to": ids[to[linked]]})

    return pairs.mapInArrow(compare, "node bigint, links bigint, to bigint")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, block_rows: int = 1024) -> DataFrame:
    """Links and groups of near-duplicate vectors.

    Takes columns ``vec_id``, ``embedding`` and ``label`` (an integer).  Vectors
    link if their labels are equal and their cosine is at least ``threshold``, a
    positive number.  Returns one row per vector: ``vec_id``, ``n_links``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for that vector).

    Rows that repeat whole count as one vector.  A vector that is null or zero,
    holds a null or non-finite number, or has no label links with nothing.
    Missing coordinates of a shorter vector count as zero.
    """
    rows = vectors.select("vec_id", "embedding", "label").distinct()
    usable = F.expr(
        "label is not null and coalesce(exists(embedding, x -> x <> 0), false) and "
        "coalesce(forall(embedding, x -> x is not null and abs(x) < double('inf')), false)"
    )
    rows = stored(rows.withColumn("usable", usable), "vectors")
    texts = rows.where("usable").groupBy("label", "embedding")
    texts = texts.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    unique = stored(texts.withColumn("node", F.monotonically_increasing_id()), "vectors")
    width = unique.agg(F.max(F.size("embedding"))).first()[0] or 1
    axes = principal_axes(unique, width)
    blocks = stored(_blocks(unique, axes, block_rows), "blocks")

    # On any axis two unit vectors are at most as far apart as in space.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    ends = blocks.select("label", "block", "low", "high")
    others = ends.toDF("label", "other_block", "other_low", "other_high")
    close = (F.col("other_low") - F.col("high") <= reach) & (F.col("low") - F.col("other_high") <= reach)
    pairs = ends.join(others, "label").where(close & (F.col("block") <= F.col("other_block")))
    pairs = pairs.select("block", "other_block").repartition("block", "other_block")
    held = blocks.select("block", "nodes", "copies", "vectors")
    pairs = pairs.join(held, "block").join(held.toDF(*(f"other_{c}" for c in held.columns)), "other_block")
    compared = stored(_compare(pairs, width, threshold), "links")

    groups = connected_components(compared.select("node", "to"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = unique.join(links, "node", "left").join(groups, "node", "left")
    firsts = labelled.groupBy("component").agg(F.min("first").alias("smallest")).where("component is not null")
    labelled = labelled.join(firsts, "component", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "first").alias("component_id"),
    )
    known = rows.where("usable").join(labelled, ["label", "embedding"])
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = known.select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
