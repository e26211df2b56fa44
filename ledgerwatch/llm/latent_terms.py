"""Distributed randomised SVD of a sparse passage-by-term matrix.

Subspace iteration needs only products of the matrix with a thin one. Tasks
multiply the rows they hold and add up their part of the result; parts are summed
by slices of terms, so no task or driver sees the matrix itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 16


def leading_directions(rows: DataFrame, n_terms: int, dimensions: int, rounds: int = 3, seed: int = 7) -> np.ndarray:
    """Orthonormal ``n_terms`` x ``dimensions`` basis of the leading right singular vectors.

    ``rows (terms array<int>, weights array<double>)`` are the matrix's sparse rows.
    The basis has fewer columns where the matrix has a lower rank.
    """
    size = -(-n_terms // SLICES)
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_terms, min(dimensions, n_terms))))
    strength = np.zeros(basis.shape[1])
    for _ in range(rounds):
        thin = basis

        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(thin)
            for batch in batches:
                for terms, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    weights = np.array(weights)
                    np.add.at(total, terms, np.outer(weights, weights @ thin[terms]))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(SLICES), pa.int32()),
                pa.array([total[k * size:(k + 1) * size].tobytes() for k in range(SLICES)], pa.binary())], ["slice", "part"])

        def added(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(part.as_py()) for part in table.column("part"))
            return pa.table({"slice": table.column("slice")[:1], "part": pa.array([np.asarray(total).tobytes()], pa.binary())})

        parts = rows.mapInArrow(multiplied, "slice int, part binary").groupBy("slice").applyInArrow(
            added, "slice int, part binary").collect()
        product = np.concatenate([np.frombuffer(p.part) for p in sorted(parts, key=lambda p: p.slice)])
        basis, triangle = np.linalg.qr(product.reshape(n_terms, -1))
        strength = np.abs(np.diag(triangle))
    return basis[:, strength > 1e-9 * max(strength.max(initial=0), 1e-300)]
