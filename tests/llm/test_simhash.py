import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from oreflow.llm import queries
from oreflow.llm.components import connected_components
from oreflow.llm.simhash import find_near_duplicate_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import assert_rows_equal, make_df, collect_rows, write_parquet


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_near_duplicate_components_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "TWO  words"]
    for _ in range(4):
        words = generate_prose(rng, 300).split()
        for _ in range(20):
            words[rng.randrange(300)] = "edited"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[component_id]).bit_count() > 2
        for node, component_id in component_ids.items()
    )

    write_parquet(make_documents_df(spark, texts), tmp_path / "documents.parquet")
    expected = [
        (node, f"{fingerprints[node]:016x}", component_id, node == component_id)
        for node, component_id in component_ids.items()
    ]
    assert_rows_equal(queries.near_copies(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("distance", "crowded_bucket"),
    [(0, 3), (1, 3), (2, 1), (2, 4), (2, 1000), (3, 4), (4, 1000)],
)
def test_finds_all_pairs_within_hamming_distance_regardless_of_bucket_skew(
    spark, distance, crowded_bucket
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < 300:
        mutated = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
        )
        fingerprints += [mutated] * (mutated not in fingerprints)
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in enumerate(fingerprints)
    ]
    actual = collect_rows(
        find_near_duplicate_pairs(
            make_df(spark, "fingerprint bigint, node int", signed_rows),
            distance,
            crowded_bucket,
        )
    )
    expected = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }
    assert {tuple(sorted(pair)) for pair in actual} == expected


def test_connected_components_handles_long_chains_hubs_and_duplicate_edges(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(40)), *pairwise(rng.sample(range(100, 160), 60))]
    edges += [(1, 0), (0, 1), (600, 601), *((999, leaf) for leaf in range(200, 500))]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)), expected.items()
    )
