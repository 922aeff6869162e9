"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from oreflow.llm.components import connected_components
from oreflow.llm.corpus import Corpus
from oreflow.llm.tasks import map_texts
from oreflow.llm.words import Words
from oreflow.operators.frames import checkpoint, checkpoint_and_measure, union_all
from oreflow.operators.lookup import (
    SIZE_IN_BYTES_EXPR,
    join_lookup,
    join_measured,
    sort_merge_join,
)

HASH_SEED = 42
NUM_SEGMENTS = 2
SEGMENT_BITS = 64 // NUM_SEGMENTS
# Beyond this distance the Hamming balls are too large to enumerate efficiently.
MAX_HAMMING_DISTANCE = 4

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def mark_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    crowded_bucket: int = 128,
) -> DataFrame:
    """Cluster near-duplicates into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Adds ``fingerprint`` (64 bits, as a signed bigint), ``component_id`` (the ``doc_id`` of the component's earliest
    row) and ``kept``, which is true only for that row. ASCII case is ignored, and a text with fewer than
    ``shingle_words`` words is a single shingle. Texts with no words have fingerprint 0 and are linked like any other.

    Fingerprints are deduplicated before the search, so each distinct value is searched once. ``crowded_bucket`` is
    the size above which a bucket is treated as skewed; it affects only the search strategy, not the result.
    """
    corpus = Corpus.ranked(docs)
    hashed = map_texts(
        corpus.rows,
        partial(fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )
    hashed = checkpoint(hashed.select("rank", "doc_id", "fingerprint"))

    # Use the earliest row for each fingerprint as its graph node. The struct sorts by rank and includes the doc_id.
    nodes = checkpoint(
        hashed.groupBy("fingerprint").agg(expr("min(struct(rank, doc_id)) AS node"))
    )
    components = connected_components(
        find_near_duplicate_pairs(nodes, max_distance, crowded_bucket)
    )
    representatives = sort_merge_join(nodes, components, ["node"]).select(
        "fingerprint", coalesce("component", "node").alias("leader")
    )
    assignments = sort_merge_join(hashed, representatives, ["fingerprint"]).selectExpr(
        "rank",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader.rank = rank AS kept",
    )
    return corpus.result(
        sort_merge_join(corpus.rows, assignments, ["rank"]),
        "fingerprint",
        "component_id",
        "kept",
    )


def fingerprints(texts: pa.StringArray, shingle_words: int) -> dict[str, np.ndarray]:
    """Compute each text's SimHash: a bitwise strict majority vote over its XXH64 shingle hashes, including repeats."""
    words = Words(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    is_shingle_start = words.starts_run(shingle_words)
    is_shingle_start[words.offsets[:-1][words.counts > 0]] = True
    shingle_starts = np.flatnonzero(is_shingle_start)
    doc_idx = words.owners[shingle_starts]
    shingles = words.phrases(shingle_starts, shingle_lengths[doc_idx])
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingle_starts)
    )

    # Per-byte histograms take 8 passes, whereas counting each bit would take 64.
    histograms = (
        np.bincount(doc_idx << 8 | byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    bits = 2 * bit_counts > np.bincount(doc_idx, minlength=len(texts))[:, None]
    return {
        "fingerprint": np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
    }


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, crowded_bucket: int
) -> DataFrame:
    """Return all ``node`` pairs whose distinct ``fingerprint`` values differ in at most ``max_distance`` bits.

    Each fingerprint segment has a hash table, bucketed by that segment's value. Two close fingerprints are closer
    still in at least one segment, so probing a small Hamming ball of buckets in each table finds every pair. The
    result may contain duplicate pairs.

    Skewed buckets (more than ``crowded_bucket`` fingerprints) are not compared pairwise. Their members and all
    potential matches are instead searched using Hamming balls around the full fingerprints, at a fixed cost for each.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}.")
    # Pigeonhole principle: if every segment differed by more than its radius, the total would exceed max_distance.
    radii = [
        (max_distance - segment) // NUM_SEGMENTS
        for segment in range(min(NUM_SEGMENTS, max_distance + 1))
    ]
    bucket_keys = array(*(_bucket_key(segment) for segment in range(len(radii))))
    entries = nodes.withColumn("bucket", explode(bucket_keys))

    skewed_buckets = (
        entries.groupBy("bucket")
        .count()
        .filter(col("count") > crowded_bucket)
        .select("bucket")
    )
    skewed_buckets, metrics = checkpoint_and_measure(
        skewed_buckets, {"bytes": SIZE_IN_BYTES_EXPR}
    )
    pairs = []
    if metrics["bytes"]:
        candidates = join_lookup(
            entries,
            _generate_probes(skewed_buckets, radii).distinct(),
            ["bucket"],
            "left_semi",
        )
        pairs.append(
            _find_pairs_by_ball_overlap(
                candidates.drop("bucket").distinct(), max_distance
            )
        )
        entries = join_measured(
            entries, skewed_buckets, metrics["bytes"], ["bucket"], "left_anti"
        )

    # Probe only from the higher bucket key to the lower, so that each pair of buckets is compared once.
    probes = (
        _generate_probes(entries.withColumn("home", col("bucket")), radii)
        .filter("bucket <= home")
        .drop("home")
    )
    return union_all([*pairs, _verify_candidates(probes, entries, max_distance)])


def _bucket_key(segment: int) -> Column:
    """Build a bucket key with the segment's value in the low bits and its index in the high bits."""
    value = shiftrightunsigned("fingerprint", segment * SEGMENT_BITS).bitwiseAND(
        2**SEGMENT_BITS - 1
    )
    return value.bitwiseOR(segment << SEGMENT_BITS)


def _hamming_ball_masks(n_bits: int, radius: int) -> Column:
    """Return all XOR masks that flip up to ``radius`` of the lowest ``n_bits`` bits."""
    single_bit_masks = [1 << bit for bit in range(n_bits)]
    masks = [
        sum(flipped)
        for n_flips in range(radius + 1)
        for flipped in combinations(single_bit_masks, n_flips)
    ]
    return expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
    )


def _generate_probes(entries: DataFrame, radii: list[int]) -> DataFrame:
    segment_masks = array(
        *(_hamming_ball_masks(SEGMENT_BITS, radius) for radius in radii)
    )
    exploded = entries.withColumn(
        "flip", explode(segment_masks[shiftright("bucket", SEGMENT_BITS).cast("int")])
    )
    return exploded.withColumn("bucket", expr("bucket ^ flip")).drop("flip")


def _find_pairs_by_ball_overlap(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs by joining the Hamming balls around their fingerprints.

    Two fingerprints are within ``max_distance`` if and only if balls of about half that radius around them intersect.
    """

    def expand(radius: int) -> DataFrame:
        exploded = nodes.withColumn("flip", explode(_hamming_ball_masks(64, radius)))
        return exploded.selectExpr(
            "fingerprint", "node", "fingerprint ^ flip AS bucket"
        )

    return _verify_candidates(
        expand(max_distance - max_distance // 2),
        expand(max_distance // 2),
        max_distance,
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    other_entries = entries.selectExpr(
        "bucket", "fingerprint AS other_fingerprint", "node AS other_node"
    )
    hamming_distance = bit_count(expr("fingerprint ^ other_fingerprint"))
    candidates = sort_merge_join(probes, other_entries, ["bucket"], "inner")
    return candidates.filter(hamming_distance.between(1, max_distance)).select(
        "node", "other_node"
    )
