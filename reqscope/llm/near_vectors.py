"""Links between near-equal embeddings, by an inverted multi-index.

Each half of the unit vectors has a codebook of its own, so a pair of codes
names one cell of a product grid.  A vector visits cells in the order of the
least distance at which they can hold a neighbour, nearest first, and stops
where no neighbour can be: that is full recall for the given cosine.  All
pairs it meets are then checked in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.common import components, stage

BLOCK = 1500  # vectors of a cell that one task compares at a time


def unit_rows(vectors: list) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(rows: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centres of a plain k-means."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:size]]
    for _ in range(rounds):
        nearest = ((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def least_distances(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own code, and the squared distance from it to the nearest point of every code's region."""
    squared = (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)
    own = squared.argmin(1)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(-1))[own]
    ahead = np.maximum(squared - squared[np.arange(len(rows)), own][:, None], 0)
    bound = np.divide(ahead, 2 * apart, out=np.zeros_like(ahead), where=apart > 0)
    return own, bound**2


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Pairs of codes by rising sum of their distances, up to ``reach`` (the multi-sequence traversal)."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap and heap[0][0] <= reach:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))


def _cells(vectors: DataFrame, books: tuple[np.ndarray, np.ndarray], least: float) -> DataFrame:
    """(vec_id, label, copies, embedding, cell, home): one row for the own cell and one for each cell to visit."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    reach = 2 - 2 * least + 1e-9

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                rows = unit_rows(part["embedding"].tolist())
                half = first.shape[1]
                (own_a, a), (own_b, b) = least_distances(rows[:, :half], first), least_distances(rows[:, half:], second)
                home = own_a * len(second) + own_b
                visits = [[i * len(second) + j for i, j in visited_cells(x, y, reach)] for x, y in zip(a, b)]
                yield part.assign(cell=home, home=True)
                again = part.iloc[np.repeat(np.arange(len(part)), [len(v) for v in visits])]
                yield again.assign(cell=[c for v in visits for c in v], home=False)

    return vectors.mapInPandas(place, "vec_id long, label string, copies long, embedding array<double>, cell int, home boolean")


def _links_of_block(least: float):
    """Links between the visitors and the residents of one block of a cell."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        here, visitors = block[block["home"]], block[~block["home"]]
        if here.empty or visitors.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "root": []})
        ids, others = visitors["vec_id"].to_numpy(), here["vec_id"].to_numpy()
        linked = unit_rows(visitors["embedding"].tolist()) @ unit_rows(here["embedding"].tolist()).T >= least
        linked &= ids[:, None] != others[None]
        links = linked @ here["copies"].to_numpy()
        # The smallest vec_id that each can reach within the block keeps the block connected with one edge a vector.
        top = np.iinfo(np.int64).max
        roots, other_roots = ids.copy(), others.copy()
        while True:
            new = np.minimum(roots, np.where(linked, other_roots[None], top).min(1))
            other_new = np.minimum(other_roots, np.where(linked, new[:, None], top).min(0))
            if (new == roots).all() and (other_new == other_roots).all():
                break
            roots, other_roots = new, other_new
        return pd.DataFrame(
            {"vec_id": np.append(ids, others), "links": np.append(links, np.zeros(len(others), np.int64)), "root": np.append(roots, other_roots)}
        ).query("links > 0 or vec_id != root")

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.98, codes: int = 8, sample_rows: int = 4000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors link if their labels are equal and their cosine is at least
    ``least``.  ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept``
    marks the vector with that id.  A vector without a label, null, of zeros,
    or with a null or non-finite component links with nothing, and vectors of
    different lengths never link.  Codebooks are fitted on up to
    ``sample_rows`` vectors; all vectors are indexed.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("embedding"))
    # Vectors of another length get a label of their own.
    good = rows.where(usable).withColumn("label", F.concat_ws("/", F.size("embedding"), "label"))
    # Equal vectors are one, with a number of copies.
    groups = stage(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-groups")
    found = []
    for (length,) in groups.select(F.size("embedding")).distinct().orderBy(F.size("embedding")).collect():
        same = groups.where(F.size("embedding") == length).select(F.col("first").alias("vec_id"), "label", "copies", "embedding")
        sample = unit_rows([r.embedding for r in same.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").collect()])
        half = (length + 1) // 2
        books = codebook(sample[:, :half], codes), codebook(sample[:, half:], codes) if length > 1 else np.zeros((1, 0))
        cells = stage(_cells(same, books, least), "vector-cells")
        # A crowded cell is split into blocks; every visitor meets each block of residents once.
        crowd = cells.groupBy("label", "cell").agg(F.count_if("home").alias("residents"), F.count_if(~F.col("home")).alias("visitors"))
        blocks = crowd.where("residents > 0").select(
            "label", "cell", F.ceil(F.col("residents") / BLOCK).alias("across"), F.ceil(F.col("visitors") / BLOCK).alias("down")
        )
        spread = cells.join(blocks, ["label", "cell"])
        dealt = F.pmod(F.xxhash64("vec_id"), F.when(F.col("home"), F.col("across")).otherwise(F.col("down")))
        every = F.sequence(F.lit(0), F.when(F.col("home"), F.col("down")).otherwise(F.col("across")).cast("int") - 1)
        spread = spread.withColumn("own", dealt).withColumn("other", F.explode(every))
        spread = spread.withColumn("across", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")))
        spread = spread.withColumn("down", F.when(F.col("home"), F.col("other")).otherwise(F.col("own")))
        found.append(
            spread.select("label", "cell", "across", "down", "vec_id", "copies", "embedding", "home")
            .groupBy("label", "cell", "across", "down")
            .applyInPandas(_links_of_block(least), "vec_id long, links long, root long")
        )
    links = spark.createDataFrame([], "vec_id long, links long, root long")
    for part in found:
        links = links.union(part)
    links = stage(links, "vector-links")
    joined = components(links.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")), "vector-components")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_groups = (
        groups.join(counts, F.col("first") == F.col("vec_id"), "left")
        .join(joined, F.col("first") == F.col("node"), "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    linked = good.join(of_groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
