"""Weighted MinHash LSH band keys using improved consistent weighted sampling (ICWS; Ioffe, 2010).

The probability that two sets produce the same sample equals their weighted Jaccard similarity.
"""

import numpy as np

from cartflow.llm.arrays import ODD_MULTIPLIER, mix64

# Scales 32 random bits into the open interval (0, 1), even after rounding to float32.
_UNIFORM_SCALE = np.float32(2.0**-32 * (1 - 2.0**-23))


def sample(
    offsets: np.ndarray, items: np.ndarray, log_weights: np.ndarray, seed: int
) -> np.ndarray:
    """Draw one sample per non-empty set: a 32-bit hash of the chosen item and its quantized weight.

    The quantization step is a Gamma(2, 1) variate, generated as the sum of two exponentials. Each
    one's share of the sum is uniform and independent of the sum, so it serves as the random shift.
    """
    hashes = mix64(items + np.uint64(seed * int(ODD_MULTIPLIER) % 2**64))
    exp1, exp2 = -np.log(_bits_to_uniforms(hashes))
    u1, u2 = _bits_to_uniforms(mix64(hashes))
    step = exp1 + exp2
    quantized_weights = np.floor((log_weights + exp1) / step)
    scores = -np.log(u1 * u2) * np.exp(-(step * quantized_weights + exp2))
    sample_hashes = (
        (hashes + quantized_weights.view(np.uint32)) * ODD_MULTIPLIER
    ) >> 32
    packed = (scores.view(np.uint32).astype(np.uint64) << 32) | sample_hashes
    return np.minimum.reduceat(packed, offsets[:-1]) & 0xFFFFFFFF


def compute_band_keys(
    offsets: np.ndarray,
    items: np.ndarray,
    weights: np.ndarray,
    num_bands: int,
    rows_per_band: int,
) -> np.ndarray:
    """Return ``num_bands`` LSH keys per non-empty set, each a hash of ``rows_per_band`` samples."""
    log_weights = np.log(weights, dtype=np.float32)
    keys = np.tile(np.arange(num_bands, dtype=np.uint64) << 32, (len(offsets) - 1, 1))
    for seed in range(num_bands * rows_per_band):
        band = seed // rows_per_band
        keys[:, band] = mix64(keys[:, band] + sample(offsets, items, log_weights, seed))
    return keys.view(np.int64)


def _bits_to_uniforms(bits: np.ndarray) -> np.ndarray:
    halves = bits.view(np.uint32).reshape(-1, 2).T
    return (halves.astype(np.float32, order="C") + np.float32(0.5)) * _UNIFORM_SCALE
