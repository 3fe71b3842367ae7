"""Exact multivariate hypergeometric sampling from populations of any 64-bit size."""

import numpy as np


def draw(rng: np.random.Generator, counts: np.ndarray, size: int) -> np.ndarray:
    """Return per-category counts for a uniform sample of ``size`` items without replacement.

    NumPy's sampler is limited to a billion items. This one runs a Bernoulli trial per item, then
    repeats to fill any shortfall or remove any excess. Every step treats all items equally, so the
    sample is uniform, and each step reduces the size error to roughly its square root.
    """
    if not 0 <= size <= counts.sum():
        raise ValueError(f"Cannot draw {size} of {counts.sum()} items")
    sampled = np.zeros(len(counts), np.int64)
    while delta := size - int(sampled.sum()):
        eligible = counts - sampled if delta > 0 else sampled
        sampled = sampled + np.sign(delta) * rng.binomial(
            eligible, abs(delta) / eligible.sum()
        )
    return sampled


def even_sizes(total: int, num_parts: int) -> np.ndarray:
    """Split ``total`` into ``num_parts`` sizes that differ by at most one, largest first."""
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
