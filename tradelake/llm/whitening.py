"""Whitened principal components of embeddings, by contour integration.

Vectors are read as whole numbers, so sums over them are exact whatever their order.  Spark adds
up the covariance; its size depends on the vectors' length alone.  An integral of shifted inverses
around an interval of the real line projects random vectors onto the eigenvectors whose values
lie within, and Rayleigh-Ritz extracts them.  How many there must be is known beforehand: by
Sylvester's law the signs of a factorisation's pivots count the eigenvalues above a shift.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.shared import saved, small_batches

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Larger entries don't fit the whole numbers used here.
LARGEST = 2.0**40

# Points of the integral on the upper half circle; the lower half mirrors them.
POINTS = 12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, without computing any.

    Counts positive pivots of a symmetric elimination.  Where no diagonal entry is large
    enough to divide by, a pair of rows is eliminated at once; such a pair has one positive
    and one negative direction.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        best = int(np.argmax(size.diagonal()))
        i, j = np.unravel_index(int(np.argmax(size)), size.shape)
        if size[i, j] == 0:
            break
        if size[best, best] >= 0.6 * size[i, j]:
            picked = [best]
            above += rest[best, best] > 0
        else:
            picked = [i, j]
            above += 1
        others = np.setdiff1d(np.arange(len(rest)), picked)
        side = rest[np.ix_(others, picked)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(picked, picked)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _lower_end(matrix: np.ndarray, wanted: int, low: float) -> float:
    """A value from ``low`` up with ``wanted`` eigenvalues above it, or more where they lie too close."""
    top = high = float(np.abs(matrix).sum(1).max())
    for _ in range(50):
        middle = (low + high) / 2
        count = eigenvalues_above(matrix, middle)
        if count == wanted:
            return middle
        low, high = (middle, high) if count > wanted else (low, middle)
    return low - 1e-9 * top


def leading_components(covariance: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Directions without variance have none, so fewer than ``wanted`` may come back.  Each
    eigenvector's largest entry is positive.
    """
    largest = float(np.abs(covariance).max(initial=0.0))
    if not largest:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = covariance / largest
    n = len(matrix)
    low = n * 1e-13 * np.trace(matrix)
    inside = eigenvalues_above(matrix, low)
    if inside > wanted:
        low = _lower_end(matrix, wanted, low)
        inside = eigenvalues_above(matrix, low)
    while eigenvalues_above(matrix, 2 * low) == inside:
        low *= 2
    high = 1.01 * float(np.abs(matrix).sum(1).max())
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angles = np.pi / 2 * (nodes + 1)
    rng = np.random.default_rng(0)
    size = min(n, inside + inside // 2 + 4)
    space = rng.normal(size=(n, size))
    while True:
        before = np.inf
        for _ in range(40):
            projected = np.zeros((n, size))
            for angle, weight in zip(angles, weights):
                turn = radius * np.exp(1j * angle)
                solved = np.linalg.solve((centre + turn) * np.eye(n) - matrix, space.astype(complex))
                projected += weight / 2 * (turn * solved).real
            basis = np.linalg.qr(projected)[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            space = basis @ turned
            found = values > low
            left = np.abs(matrix @ space[:, found] - space[:, found] * values[found]).max(initial=0.0)
            # Each pass shrinks what is left by a factor, until only rounding remains.
            exact = found.sum() == inside and before / 2 < left < 1e-12 * n
            if exact:
                break
            before = left
        if exact or size == n:
            break
        # Some are missing, by the count, or not exact: search with more vectors.
        size = min(n, 2 * size)
        space = rng.normal(size=(n, size))
    order = np.argsort(-values[found], kind="stable")[:wanted]
    vectors = space[:, found][:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(order))])
    return values[found][order] * largest, vectors * signs


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum ``row`` by vector length and row number, over all rows of a task."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for length, number, row in zip(batch["length"], batch["number"], batch["row"]):
            at = int(length), int(number)
            sums[at] = sums[at] + row if at in sums else np.array(row, float)
    rows = [(length, number, row) for (length, number), row in sums.items()]
    yield pd.DataFrame(rows, columns=["length", "number", "row"])


def _whole_numbers(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """The usable vectors as whole numbers: ``vec_id, length, x``."""
    c = F.col(embedding).cast("array<double>")
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= LARGEST)) & (F.size(c) > 0)
    x = F.transform(c, lambda v: F.floor(v * SCALE).cast("long") + OFFSET)
    return vectors.where(usable).select(F.col(vec_id).alias("vec_id"), F.size(c).alias("length"), x.alias("x"))


def _covariances(rows: DataFrame, sums: dict[int, tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """The covariance of each length's vectors, whose numbers and sums are given."""
    # Vectors are centred at the rounded mean, so that products stay whole and their sums exact.
    centres = {length: np.array([round(Fraction(t, n)) for t in total]) for length, (n, total) in sums.items()}

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, group in batch.groupby("length"):
                y = (np.stack(group["x"].to_numpy()) - centres[length]).astype(float)
                found[length] = found.get(length, 0) + y.T @ y
        for length, matrix in found.items():
            yield pd.DataFrame({"length": length, "number": np.arange(len(matrix)), "row": list(matrix)})

    schema = "length int, number int, row array<double>"
    partial = rows.select("length", "x").mapInPandas(products, schema)
    # Each row of a matrix is added up on its own, from one row a task.
    matrices = {length: np.zeros((length, length)) for length in sums}
    for r in partial.repartition("length", "number").mapInPandas(_add_up, schema).toLocalIterator():
        matrices[r["length"]][r["number"]] = r["row"]
    for length, (n, total) in sums.items():
        rest = np.array([float(Fraction(t, n) - int(c)) for t, c in zip(total, centres[length])])
        matrices[length] = matrices[length] / n - np.outer(rest, rest)
    return matrices


def whitened_components(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Project vectors on their principal components, scaled to variance 1.

    Returns a row for each vector and component: ``vec_id``, ``component`` from 1, ``n``, the
    vectors fitted, ``deviation``, the exact squared distance from the mean times ``n`` squared
    (null above 38 digits), ``whitened``, ``explained``, the component's share of the variance,
    and ``identity_error``, by how much the whitened covariance differs from the identity.

    Vectors that are null, empty, or hold a null, non-finite or enormous entry are left out.
    Those of another length are fitted on their own.  Directions without variance are no
    components, so equal vectors, or a single one, give no rows.  Repeated rows count each time.
    """
    small_batches(vectors.sparkSession)
    rows = saved(_whole_numbers(vectors, vec_id, embedding), "whole-vectors")
    entries = rows.select("length", F.posexplode("x").alias("i", "value")).groupBy("length", "i")
    sums: dict[int, tuple[int, list[int]]] = {}
    for r in entries.agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("s")).orderBy("length", "i").collect():
        sums.setdefault(r["length"], (r["n"], []))[1].append(int(r["s"]))
    models, described = {}, []
    for length, covariance in _covariances(rows, sums).items():
        values, directions = leading_components(covariance, components)
        scaled = directions / np.sqrt(values)
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
        models[length] = (*sums[length], scaled)
        for k, value in enumerate(values):
            described.append((length, k, sums[length][0], float(value / np.trace(covariance)), float(error)))

    @F.pandas_udf("deviation string, whitened array<double>")
    def project(lengths: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"deviation": None, "whitened": None}, index=vectors.index, dtype=object)
        for length, group in vectors.groupby(lengths):
            n, total, scaled = models[length]
            # x - S/n is taken as (x - whole) - rest/n, of which only the last step rounds.
            whole = np.array([t // n for t in total])
            rest = np.array([t % n for t in total])
            apart = np.stack(group.to_numpy()) - whole
            fits = length * (n * (float(np.abs(apart).max()) + 1)) ** 2 < 2**63
            exact = apart if fits else apart.astype(object)
            found.loc[group.index, "deviation"] = [str(d) for d in ((n * exact - rest) ** 2).sum(1)]
            found.loc[group.index, "whitened"] = pd.Series(list((apart - rest / n) @ scaled), group.index)
        return found

    schema = "length int, place int, n long, explained double, identity_error double"
    facts = F.broadcast(vectors.sparkSession.createDataFrame(described, schema))
    projected = rows.select("vec_id", "length", project("length", "x").alias("p"))
    each = projected.select("vec_id", "length", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return each.join(facts, ["length", "place"]).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as decimal(38,0))").alias("deviation"),
        "whitened",
        "explained",
        "identity_error",
    )
