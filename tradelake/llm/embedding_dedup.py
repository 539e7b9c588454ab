"""Near-duplicate vectors through an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of codes, one per half, names
a cell of the product grid.  Every vector lies in one cell and visits others in order of
their distance, summed over the halves, beyond that of its own cell.  It stops at a distance
chosen so that a vector at just the wanted angle is met with a probability of ``RECALL`` or
more, from whichever side.  What meets in a cell is compared exactly, in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import linked_groups, saved, small_batches, spanning_links

COSINE = 0.9
RECALL = 0.98
# The codebooks are fitted to at most so many vectors.
SAMPLE = 10_000
CELL_VECTORS = 200
MAX_CODES = 128
BLOCK = 1000


class ProductGrid:
    """Codebooks for both halves of unit vectors, and how far to look around a vector."""

    def __init__(self, sample: np.ndarray, codes: int, cosine: float, recall: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.books = [self._codebook(part, codes, rng) for part in (sample[:, : self.half], sample[:, self.half :])]
        # Vectors at the wanted angle in random directions stand for the hardest links.
        some = sample[:2000]
        aside = rng.normal(size=some.shape)
        aside -= (aside * some).sum(1, keepdims=True) * some
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        other = cosine * some + math.sqrt(1 - cosine**2) * aside
        here, there = self.beyond(some), self.beyond(other)
        at = np.arange(len(some))
        ways = [sum(b[at, o.argmin(1)] for b, o in zip(x, y)) for x, y in ((here, there), (there, here))]
        self.reach = float(np.quantile(np.minimum(*ways), recall)) + 1e-9

    @staticmethod
    def _codebook(part: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
        book = part[rng.choice(len(part), min(codes, len(part)), replace=False)].copy()
        for _ in range(10):
            nearest = ((book**2).sum(1) - 2 * part @ book.T).argmin(1)
            for code in np.unique(nearest):
                book[code] = part[nearest == code].mean(0)
        return book

    def beyond(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance to every code beyond the nearest one's."""
        found = []
        for part, book in zip((vectors[:, : self.half], vectors[:, self.half :]), self.books):
            distance = (book**2).sum(1) - 2 * part @ book.T
            found.append(distance - distance.min(1, keepdims=True))
        return found

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The cells each vector visits, nearest first; the first is its own."""
        one, two = self.beyond(vectors)
        row, code = np.nonzero(one <= self.reach)
        left = self.reach - one[row, code]
        pair, other = np.nonzero(two[row] <= left[:, None])
        row, cell = row[pair], code[pair] * len(self.books[1]) + other
        order = np.lexsort((one[row, code[pair]] + two[row, other], row))
        return np.split(cell[order], np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def _comparer(grids: dict[int, ProductGrid], cosine: float):
    def compare(visitors: pd.DataFrame, residents: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(visitors) and len(residents):
            grid = grids[len(visitors["unit"].iloc[0])]
            v, r = (np.stack(x["unit"].to_numpy()).astype(float) for x in (visitors, residents))
            v_id, r_id = visitors["rep"].to_numpy(np.int64), residents["rep"].to_numpy(np.int64)
            linked = (v @ r.T >= cosine) & (v_id[:, None] != r_id[None, :])
            # A resident who visits the visitor's cell counts the link there.
            one, two = grid.beyond(r)
            home = np.array([c[0] for c in grid.visits(v)])
            back = one[:, home // len(grid.books[1])] + two[:, home % len(grid.books[1])] <= grid.reach
            mine = linked @ residents["copies"].to_numpy(np.int64)
            theirs = (linked & ~back.T).T @ visitors["copies"].to_numpy(np.int64)
            rows += [(i, 0, i, int(n)) for i, n in zip(v_id, mine) if n]
            rows += [(i, 0, i, int(n)) for i, n in zip(r_id, theirs) if n]
            rows += [(a, 1, b, 0) for a, b in spanning_links(linked, v_id, r_id)]
        return pd.DataFrame(rows, columns=["a", "is_link", "b", "n"], dtype="int64")

    return compare


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``unit``, the vector at length 1; null where it has none."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    checked = vectors.withColumn("norm", F.when(~odd, norm))
    unit = F.transform("vector", lambda x: x / F.col("norm"))
    return checked.withColumn("unit", F.when((F.col("norm") > 0) & (F.col("norm") < float("inf")), unit)).drop("norm")


def _fitted_grid(reps: DataFrame, total: int, cosine: float, recall: float) -> ProductGrid:
    """A grid for vectors of one length, fitted to the ``SAMPLE`` first by a hash of their ids."""
    place = F.xxhash64("rep")
    # Twice the share that is wanted leaves few to sort, and hardly ever too few.
    drawn = reps.where(F.pmod(place, F.lit(1_000_000)) < 2_000_000 * SAMPLE / total)
    sample = drawn.orderBy(place).limit(SAMPLE).select("unit").toPandas()["unit"]
    codes = min(MAX_CODES, max(1, round(math.sqrt(total / CELL_VECTORS))))
    return ProductGrid(np.stack(sample.to_numpy()).astype(float), codes, cosine, recall)


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE, recall: float = RECALL
) -> DataFrame:
    """Links by cosine: ``vec_id, n_links, component_id, kept``, one row per id.

    ``n_links`` counts the other vectors at ``cosine`` or more, ``component_id`` is the
    smallest id reached over any number of links, and ``kept`` marks that vector.  Vectors
    that are null, zero or hold a null or non-finite number link with nothing.  Vectors of
    different lengths never link; each length has a grid of its own, so there should be few.  Where rows repeat an id, the greatest vector counts; rows
    without an id are left out.  Equal vectors are searched for once.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    rows = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec"), F.col(embedding).cast("array<double>").alias("vector")
    )
    rows = saved(_unit_vectors(rows.groupBy("vec").agg(F.max("vector").alias("vector"))).drop("vector"), "vectors")
    usable = F.col("unit").isNotNull()
    reps = rows.where(usable).groupBy("unit").agg(F.min("vec").alias("rep"), F.count("*").alias("copies"))
    reps = saved(reps, "vector-groups")
    # Vectors of one number are alike only if they are equal, so they need no grid.
    grids = {
        r["n"]: _fitted_grid(reps.where(F.size("unit") == r["n"]), r["count"], cosine, recall)
        for r in reps.groupBy(F.size("unit").alias("n")).count().collect()
        if r["n"] > 1
    }

    @F.pandas_udf("array<long>")
    def visited(units: pd.Series) -> pd.Series:
        found = pd.Series([[]] * len(units), units.index, dtype=object)
        for length, group in units.groupby(units.map(len)):
            if length in grids:
                cells = grids[length].visits(np.stack(group.to_numpy()).astype(float))
                found[group.index] = pd.Series([c + length * MAX_CODES**2 for c in cells], group.index)
        return found

    placed = saved(reps.withColumn("cells", visited("unit")), "grid")
    home = placed.where(F.size("cells") > 0).select("rep", "copies", "unit", F.col("cells")[0].alias("cell"))
    visits = placed.select("rep", "copies", "unit", F.explode("cells").alias("cell"))
    # Full cells are split into blocks; there is a row per cell, of which there are few.
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    split = blocks(home, "r").join(blocks(visits, "v"), "cell")
    place = F.xxhash64("rep")
    others = visits.join(split, "cell").select(
        F.col("cell").alias("cell"), F.pmod(place, "v").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("r") - 1)).alias("j"), "rep", "copies", "unit"
    )
    residents = home.join(split, "cell").select(
        F.col("cell").alias("cell"), F.explode(F.sequence(F.lit(0), F.col("v") - 1)).alias("i"), F.pmod(place, "r").cast("int").alias("j"), "rep", "copies", "unit"
    )
    others, residents = (x.select(*(F.col(c).alias(c) for c in x.columns)) for x in (others, residents))
    keys = ["cell", "i", "j"]
    found = others.groupBy(*keys).cogroup(residents.groupBy(*keys))
    found = saved(found.applyInPandas(_comparer(grids, cosine), "a long, is_link long, b long, n long"), "vector-links")
    groups = linked_groups(found.where("is_link = 1").select("a", "b"), "vector-components")
    counts = found.where("is_link = 0").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    known = reps.join(counts, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    known = known.select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rep").alias("component")
    )
    linked = rows.where(usable).join(known, "unit").select("vec", "n", "component")
    rest = rows.where(~usable).select("vec", F.lit(0).cast("long").alias("n"), F.col("vec").alias("component"))
    return linked.union(rest).select(
        F.col("vec").alias("vec_id"),
        F.col("n").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("vec") == F.col("component")).alias("kept"),
    )
