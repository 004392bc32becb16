"""Sign random projection: 32-byte sketches that approximate cosine similarity for vectors of any dimension.

Each bit records which side of a random hyperplane the vector lies on. Two vectors differ in a bit with probability
angle / pi (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemart.llm.batches import binary_array, joined_bytes
from tidemart.llm.vectors import rescale_vectors

BITS = 256


@dataclass(frozen=True)
class Sketcher:
    """Hyperplane normals (`planes`) and the `min_cosine` that similar vectors' sketches reach with high probability."""

    planes: np.ndarray
    min_cosine: float

    def sketch(self, vectors: np.ndarray) -> pa.BinaryArray:
        bits = np.packbits(rescale_vectors(vectors) @ self.planes.T > 0)
        return binary_array(bits, np.arange(len(vectors) + 1) * (BITS // 8))


def unpack_signs(sketches: pa.Array) -> np.ndarray:
    """Unpack sketches into rows of +1 and -1."""
    return (
        2 * np.unpackbits(joined_bytes(sketches)).reshape(-1, BITS).astype(np.float32)
        - 1
    )


def design_sketcher(
    width: int, min_cosine: float, miss_rate: float, seed: int = 1
) -> Sketcher:
    """Build a sketcher with a false negative rate of at most `miss_rate` for pairs with similarity `min_cosine`."""
    flip_prob = math.acos(min_cosine) / math.pi
    binomial_pmf = [
        math.comb(BITS, k) * flip_prob**k * (1 - flip_prob) ** (BITS - k)
        for k in range(BITS + 1)
    ]
    max_distance = next(
        k for k in range(BITS + 1) if sum(binomial_pmf[k + 1 :]) <= miss_rate
    )
    return Sketcher(
        np.random.default_rng(seed).normal(size=(BITS, width)),
        1 - (2 * max_distance + 1) / BITS,
    )
