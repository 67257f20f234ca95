"""Bags of word shingles, and MinHash signatures whose slots match with probability equal to weighted Jaccard similarity.

Implements Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018), with shingle counts as the discrete
weights. Each unit of weight has a Poisson process whose points are assigned to random signature slots, and each slot
stores its earliest arrival time. The processes for a range of units are sampled as one and bisected only when a point
is early enough to affect the signature, so frequent shingles cost little more than rare ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.batches import (
    combine,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
    window_hashes,
)

# The first pass fills every slot for all but a fraction of about exp(-_HORIZON_MARGIN) of the bags.
_HORIZON_MARGIN = 2.5


def hash_shingles(texts: pa.StringArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `length` lowercased words, and the shingle count per text.

    A text with fewer than `length` words is padded to one shingle. A text with no words has no shingles.
    """
    words = split_words(pc.utf8_lower(texts))
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    offsets = counts_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingle_counts = np.maximum(padded_lengths - length + 1, 0)
    return (
        window_hashes(padded_hashes, length)[
            concat_ranges(offsets[:-1], shingle_counts)
        ],
        shingle_counts,
    )


@dataclass(frozen=True)
class ShingleBags:
    """Shingle multisets for a batch of texts.

    `shingles` holds each text's distinct shingle hashes, `owners` their text indices in ascending order, and `weights`
    their counts. `sizes` holds the total weight per text.
    """

    owners: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def build_shingle_bags(texts: pa.StringArray, length: int) -> ShingleBags:
    """Count the occurrences of each distinct shingle in each text."""
    shingles, shingle_counts = hash_shingles(texts, length)
    text_indices = counts_to_parent_indices(shingle_counts)
    keys = combine(shingles, text_indices)
    sort_order = np.argsort(keys)
    group_offsets = run_offsets(keys[sort_order])
    weights = np.zeros(len(shingles), np.int64)
    weights[sort_order[group_offsets[:-1]]] = np.diff(group_offsets)
    distinct_indices = np.flatnonzero(weights)
    return ShingleBags(
        text_indices[distinct_indices],
        shingles[distinct_indices],
        weights[distinct_indices],
        shingle_counts,
    )


def _sample_exponential(seeds: np.ndarray) -> np.ndarray:
    """Derive an exponential variate with mean 1 from the upper bits of each seed."""
    return -np.log(((seeds >> np.uint64(12)).astype(np.int64) + 0.5) * 2.0**-52)


def _generate_first_points(bags: ShingleBags, horizons: np.ndarray) -> list[np.ndarray]:
    """Return the bag index, seed and first arrival time of each weight unit with a point within its bag's time horizon.

    The root nodes cover the weight ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on. When a range is bisected, one
    child inherits its first arrival time and the other adds an exponential delay to it.
    """

    def build_roots(lower_bound: int, width: int) -> list[np.ndarray]:
        shingle_indices = np.flatnonzero(
            (bags.weights > lower_bound) & (shingle_horizons > 0)
        )
        seeds = combine(bags.shingles[shingle_indices], lower_bound)
        return [
            shingle_indices,
            np.full(len(shingle_indices), lower_bound),
            seeds,
            _sample_exponential(seeds) / width,
        ]

    def build_children(
        nodes: list[np.ndarray], side: int, width: int
    ) -> list[np.ndarray]:
        shingle_indices, lower_bounds, seeds, times = nodes
        child_seeds = combine(seeds, side)
        delays = np.where(
            seeds % np.uint64(2) == side, 0, _sample_exponential(child_seeds) / width
        )
        return [
            shingle_indices,
            lower_bounds + side * width,
            child_seeds,
            times + delays,
        ]

    def concat_and_prune(*groups: list[np.ndarray]) -> list[np.ndarray]:
        shingle_indices, lower_bounds, _, times = nodes = [
            np.concatenate(field) for field in zip(*groups)
        ]
        keep_indices = np.flatnonzero(
            (lower_bounds < bags.weights[shingle_indices])
            & (times <= shingle_horizons[shingle_indices])
        )
        return [field[keep_indices] for field in nodes]

    shingle_horizons = horizons[bags.owners]
    width = 1 << int(bags.weights.max()).bit_length()
    nodes = build_roots(width, width)
    while width := width // 2:
        nodes = concat_and_prune(
            build_children(nodes, 0, width),
            build_children(nodes, 1, width),
            build_roots(width, width),
        )
    shingle_indices, _, seeds, times = concat_and_prune(nodes, build_roots(0, 1))
    return [bags.owners[shingle_indices], seeds, times]


def _update_signatures(
    bags: ShingleBags, horizons: np.ndarray, signatures: np.ndarray
) -> None:
    """Update the slot minima in place with all points within the horizons, doubling the draws per unit each round."""
    num_slots = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    bag_indices, seeds, times = _generate_first_points(bags, horizons)
    num_draws = 1
    while len(bag_indices):
        draws = combine(seeds, np.arange(num_draws, 2 * num_draws)[:, None])
        points = np.cumsum(np.vstack([times, _sample_exponential(draws)]), axis=0)
        slot_indices = bag_indices * num_slots + (
            draws.astype(np.uint32).astype(np.int64) * num_slots >> 32
        )
        np.minimum.at(flat_signatures, slot_indices.ravel(), points[:-1].ravel())
        active = np.flatnonzero(points[-1] <= horizons[bag_indices])
        bag_indices = bag_indices[active]
        seeds = seeds[active]
        times = points[-1, active]
        num_draws = 2 * num_draws


def compute_bag_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Return a signature of `num_slots` arrival times per bag. All slots of an empty bag are infinite.

    Points later than a signature's maximum cannot change it. Each bag is therefore sampled up to a time horizon that
    likely exceeds that maximum, and the horizon is doubled until it does. The result equals that of unbounded sampling.
    """
    signatures = np.full((len(bags.sizes), num_slots), np.inf)
    horizons = (
        (bags.sizes > 0)
        * num_slots
        * (np.log(num_slots) + _HORIZON_MARGIN)
        / np.maximum(bags.sizes, 1)
    )
    while horizons.any():
        _update_signatures(bags, horizons, signatures)
        horizons = np.where(signatures.max(axis=1) > horizons, 2 * horizons, 0)
    return signatures
