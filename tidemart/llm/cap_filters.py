"""Spherical-cap filters from random product codes.

A filter accepts the unit vectors whose inner product with its direction meets a threshold. A code splits the space
into orthogonal blocks, each with a small random codebook, and defines a direction for every choice of one codeword per
block. The filters that a vector passes can then be enumerated without exhaustive search (Becker, Ducas, Gama and
Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving", 2016).
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from tidemart.llm.vectors import normalize_vectors

TARGET_PASSES_PER_CODE = 2
MIN_FILTERS_PER_CODE = 256
MAX_WORDS_PER_BLOCK = 256
MIN_DIMENSIONS = 64
TRIAL_PAIRS = 4000

# Vectors and codewords are quantized to multiples of 1 / _GRID. This makes their inner products exact, so a vector
# passes the same filters on every machine and in every batch.
_GRID = 2**14


@dataclass(frozen=True)
class CapFilters:
    """Spherical-cap filters defined by the codeword vectors `words[code, block, word]`.

    A vector passes a filter if its inner products with the filter's codewords sum to at least `cap`.
    """

    words: np.ndarray
    cap: float

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vector indices and filter IDs, one entry for each filter that a vector passes.

        Candidates are extended block by block and pruned once the best remaining scores cannot reach `cap`.
        """
        num_codes, num_blocks, codebook_size, dim = self.words.shape
        products = (
            np.rint(normalize_vectors(vectors) * _GRID) @ self.words.reshape(-1, dim).T
        )
        products = products.reshape(-1, num_blocks, codebook_size)
        max_products = products.max(axis=2)
        candidates = np.arange(len(products))
        filter_ids = candidates % num_codes
        scores = np.zeros(len(candidates))
        for block in range(num_blocks):
            thresholds = (
                self.cap - scores - max_products[candidates, block + 1 :].sum(axis=1)
            )
            candidate_idx, codeword_idx = np.nonzero(
                products[candidates, block] >= thresholds[:, None]
            )
            candidates = candidates[candidate_idx]
            filter_ids = filter_ids[candidate_idx] * codebook_size + codeword_idx
            scores = scores[candidate_idx] + products[candidates, block, codeword_idx]
        return candidates // num_codes, filter_ids


def design_filters(
    dim: int, pass_rate: float, min_cosine: float, miss_rate: float, seed: int = 0
) -> CapFilters:
    """Build filters that each accept at most about `pass_rate` of all directions and rarely miss a similar pair.

    The probability that two vectors share no filter in a randomly rotated code depends only on their angle, so it is
    estimated from random pairs at `min_cosine`. Independent codes are added until it falls below `miss_rate`.
    """
    rng = np.random.default_rng(seed)
    padded_dim = max(dim, MIN_DIMENSIONS)
    target_filters = max(MIN_FILTERS_PER_CODE, TARGET_PASSES_PER_CODE / pass_rate)
    num_blocks = max(2, math.ceil(math.log(target_filters, MAX_WORDS_PER_BLOCK)))
    codebook_size = math.ceil(target_filters ** (1 / num_blocks))
    cap = (
        -NormalDist().inv_cdf(TARGET_PASSES_PER_CODE / codebook_size**num_blocks)
        * math.sqrt(num_blocks / padded_dim)
        * _GRID**2
    )

    def sample_code() -> np.ndarray:
        bases = np.array_split(
            np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[0], num_blocks
        )
        return np.rint(
            [
                normalize_vectors(rng.normal(size=(codebook_size, len(basis))))
                @ basis
                * _GRID
                for basis in bases
            ]
        )

    anchors, orthogonal = normalize_vectors(
        rng.normal(size=(2, TRIAL_PAIRS, padded_dim))
    )
    orthogonal = normalize_vectors(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    trial_filters = CapFilters(sample_code()[None], cap)
    collisions = {
        pair
        for pair, _ in set(zip(*trial_filters.passed(anchors)))
        & set(zip(*trial_filters.passed(neighbors)))
    }
    num_codes = math.ceil(
        math.log(miss_rate) / math.log(1 - (len(collisions) + 1) / (TRIAL_PAIRS + 2))
    )
    return CapFilters(
        np.array([sample_code()[..., :dim] for _ in range(num_codes)]), cap
    )
