"""Executor-side shingling, MinHash signatures and LSH forest search."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sqlinlay.llm import batches

SKETCH_TYPE = (
    "struct<n_shingles: long, digest: binary, signature: binary, shingles: binary>"
)


class SimilarityConfig(NamedTuple):
    """Shingle size and Jaccard similarity threshold (``percent``) for linking two texts.

    The LSH forest is sized so that a pair exactly at the threshold shares no bucket with
    probability ``miss_rate``. This probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    @property
    def depths(self) -> tuple[int, ...]:
        """Prefix lengths that define the LSH buckets. A pair collides in about one tree in four."""
        min_depth = max(
            1, round(math.log(1 / 4) / math.log(min(self.percent, 85) / 100))
        )
        return tuple(
            sorted({min_depth, min_depth + (min_depth + 1) // 2, 2 * min_depth})
        )

    @property
    def n_trees(self) -> int:
        collision_prob = (min(self.percent, 99) / 100) ** self.depths[0]
        return math.ceil(math.log(self.miss_rate) / math.log(1 - collision_prob))

    def holds(self, n_common, size, other_size):
        return 100 * n_common >= self.percent * (size + other_size - n_common)


def compute_sketches(
    texts: pa.Array, similarity: SimilarityConfig, *, with_shingles: bool
) -> pa.Array:
    """Return each text's shingle count, 128-bit set digest, signature and optional shingle set."""
    shingles, offsets = _build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    shingle_sets = np.split(shingles, offsets[1:-1])
    n_hashes = similarity.n_trees * similarity.depths[-1]
    multipliers = batches.combine_hashes(np.arange(n_hashes), 1).astype(np.uint32) | 1
    values = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    min_hashes = np.empty((n_hashes, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(min_hashes, multipliers):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(texts), n_hashes), np.uint8)
    signatures[sizes > 0] = batches.combine_hashes(min_hashes, 0).astype(np.uint8).T
    return batches.make_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            pa.binary(),
        ),
        signature=pa.array([row.tobytes() for row in signatures], pa.binary()),
        shingles=pa.array(
            [
                shingle_set.tobytes() if with_shingles else None
                for shingle_set in shingle_sets
            ],
            pa.binary(),
        ),
    )


def as_lists(shingles: pa.Array) -> pa.Array:
    """Decode the binary shingle sets from :func:`compute_sketches` into lists of int64 hashes."""
    shingle_sets = [np.frombuffer(buffer, np.int64) for buffer in shingles.to_pylist()]
    return pa.array(shingle_sets, pa.list_(pa.int64()))


def find_links_in_cell(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that merge the components of all similar rows sharing a bucket in any tree.

    Rows that are adjacent in a tree's sort order are compared first, by descending common prefix
    length. This connects a cluster of near-duplicates with about one comparison per row. Only rows
    still outside the largest component are then compared with the other rows in their buckets.
    """
    component_ids, component = np.unique(
        cell["component"].to_numpy(), return_inverse=True
    )
    initial_component = component.copy()
    shingle_sets = [
        np.frombuffer(buffer, np.uint64) for buffer in cell["shingles"].to_pylist()
    ]
    sort_orders, prefix_lengths = _sort_by_tree_path(
        cell["signature"].to_pylist(), similarity.n_trees
    )

    trees, positions = np.nonzero(prefix_lengths >= similarity.depths[0])
    pairs = np.sort(
        [sort_orders[trees, positions], sort_orders[trees, positions + 1]], axis=0
    )
    longest_first = np.argsort(-prefix_lengths[trees, positions], kind="stable")
    for left, right in dict.fromkeys(zip(*pairs[:, longest_first].tolist())):
        if component[left] != component[right]:
            n_common = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            if similarity.holds(
                n_common, len(shingle_sets[left]), len(shingle_sets[right])
            ):
                component[component == component[right]] = component[left]

    outliers = np.flatnonzero(component != np.bincount(component).argmax())
    if len(outliers):
        buckets = np.zeros_like(sort_orders)
        sorted_bucket_ids = np.cumsum(prefix_lengths < similarity.depths[0], axis=1)
        np.put_along_axis(buckets, sort_orders[:, 1:], sorted_bucket_ids, axis=1)
        _link_outliers(outliers, buckets, shingle_sets, component, similarity)
    edges = np.unique(
        component_ids[
            np.stack([initial_component, component])[:, initial_component != component]
        ],
        axis=1,
    )
    return pa.table({"node": edges[0], "other": edges[1]})


def _build_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = batches.split_words(texts, batches.LOWER_CASE)
    word_hashes = batches.hash_strings(words.vocabulary)[words.ids]
    hashes = word_hashes.copy()
    for shift in range(1, n_words):
        extended_hashes = batches.combine_hashes(hashes[:-shift], word_hashes[shift:])
        np.copyto(
            hashes[:-shift],
            extended_hashes,
            where=words.rows[:-shift] == words.rows[shift:],
        )
    shingle_sets = [
        batches.distinct(text_hashes[: max(1, len(text_hashes) - n_words + 1)])
        for text_hashes in np.split(hashes, np.cumsum(words.counts())[:-1])
    ]
    return np.concatenate(shingle_sets), batches.counts_to_offsets(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def _sort_by_tree_path(
    signatures: list[bytes], n_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's row order by path, and the common prefix lengths of adjacent rows."""
    paths = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        len(signatures), n_trees, -1
    )
    sort_orders = np.argsort(
        paths.view(f"S{paths.shape[2]}")[:, :, 0].T, axis=1, kind="stable"
    )
    sorted_paths = paths[sort_orders, np.arange(n_trees)[:, None]]
    return sort_orders, np.logical_and.accumulate(
        sorted_paths[:, 1:] == sorted_paths[:, :-1], axis=2
    ).sum(axis=2)


def _link_outliers(
    outliers: np.ndarray,
    buckets: np.ndarray,
    shingle_sets: list[np.ndarray],
    component: np.ndarray,
    similarity: SimilarityConfig,
) -> None:
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = batches.counts_to_offsets(sizes)
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Upper bound on intersection size: a shingle unique to one set in the cell cannot be shared.
    n_shared = np.add.reduceat(counts[shingle_ids] > 1, offsets[:-1], dtype=np.int64)
    in_current_row = np.zeros(len(counts), bool)
    ids_by_row = np.split(shingle_ids, offsets[1:-1])
    for row in outliers:
        may_link = similarity.holds(
            np.minimum(n_shared, n_shared[row]), sizes, sizes[row]
        )
        candidates = np.flatnonzero(may_link & (component != component[row]))
        candidates = candidates[
            (buckets[:, candidates] == buckets[:, [row]]).any(axis=0)
        ]
        if len(candidates):
            in_current_row[ids_by_row[row]] = True
            hits = in_current_row[
                np.concatenate([ids_by_row[candidate] for candidate in candidates])
            ]
            in_current_row[ids_by_row[row]] = False
            n_common = np.add.reduceat(
                hits, batches.counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            linked_components = component[
                candidates[similarity.holds(n_common, sizes[candidates], sizes[row])]
            ]
            component[np.isin(component, linked_components)] = component[row]
