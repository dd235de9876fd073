import random
import re
from functools import cache

import numpy as np
import pytest
import xxhash

from haulcast.llm import simhash
from haulcast.llm.bk_tree import BkTree
from haulcast.llm.components import connected_components
from haulcast.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from haulcast.runtime import create_local_df, materialize
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    document,
    sorted_rows,
    prose,
)


@cache
def fingerprint_by_python(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(hashes, radius):
    """Map each hash to its connected component, linking hashes within Hamming distance ``radius``."""
    components = {value: {value} for value in hashes}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= radius and components[
                left
            ] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_hashes(rng, num_clusters, cluster_size, max_flips):
    def flip_random_bits(value):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, max_flips))
        )

    return {
        flip_random_bits(centre)
        for centre in (rng.getrandbits(64) for _ in range(num_clusters))
        for _ in range(cluster_size)
    }


@pytest.fixture(scope="module")
def with_near_copies(odd_rows):
    rng = random.Random(7)
    words = prose(rng, "aa", 700).split()
    near_duplicates = (
        " ".join(word for word in words if rng.random() > 0.002) for _ in range(40)
    )
    return odd_rows + [
        document(300 + i, text) for i, text in enumerate(near_duplicates)
    ]


@pytest.fixture(scope="module")
def expected_groups(with_near_copies):
    rows = [
        (row["doc_id"], fingerprint_by_python(row["text"])) for row in with_near_copies
    ]
    groups = brute_force_components({fingerprint for _, fingerprint in rows}, 2)
    assert max(map(len, groups.values())) > 5
    doc_ids = {
        key: [
            doc_id
            for doc_id, fingerprint in rows
            if fingerprint in group and doc_id is not None
        ]
        for key, group in groups.items()
    }
    min_doc_ids = {key: min(members, default=None) for key, members in doc_ids.items()}
    return [
        (doc_id, fingerprint, min_doc_ids[fingerprint]) for doc_id, fingerprint in rows
    ]


@pytest.mark.parametrize("radius", [0, 2, 7])
def test_bk_tree_radius_search_matches_brute_force(radius):
    hashes = np.array(
        [
            *make_clustered_hashes(random.Random(1), 30, 30, 5),
            0,
            1,
            2**64 - 1,
            2**64 - 2,
        ],
        np.uint64,
    )
    tree = BkTree.build(hashes)
    assert sorted(tree.values) == sorted(hashes)
    expected = np.argwhere(np.bitwise_count(hashes[:, None] ^ tree.values) <= radius)
    assert sorted(zip(*tree.within(hashes, radius))) == list(map(tuple, expected))


def test_connected_components_handles_large_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[201:]),
        (nodes[1], nodes[0]),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "node bigint, other bigint")
        ).collect()
    )
    assert roots == {
        node: min(component)
        for component in (nodes[:200], nodes[200:])
        for node in component
        if node != min(component)
    }


@pytest.mark.parametrize("radius", [1, 2])
def test_split_buckets_and_broadcast_trees_preserve_components(
    spark, monkeypatch, tight_limits, radius
):
    for name, value in {
        "BUCKET_LIMIT": 60,
        "SHARD_SIZE": 50,
        "PROBES_PER_SEARCH": 16,
        "BROADCAST_NODES": 400,
    }.items():
        monkeypatch.setattr(simhash, name, value)
    hashes = make_clustered_hashes(random.Random(3), 1, 400, 7) | make_clustered_hashes(
        random.Random(4), 100, 4, 3
    )
    fingerprints_df = create_local_df(
        spark,
        zip(np.array(list(hashes), np.uint64).view(np.int64).tolist()),
        "fingerprint bigint",
    )
    roots = connected_components(
        materialize(build_fingerprint_edges(fingerprints_df, radius))
    ).collect()
    actual = {}
    for node, root in roots:
        actual.setdefault(root, {root % 2**64}).add(node % 2**64)
    expected = {
        frozenset(group)
        for group in brute_force_components(hashes, radius).values()
        if len(group) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_near_duplicate_groups_match_brute_force(
    spark, with_near_copies, expected_groups, tight_limits
):
    groups = find_near_duplicate_groups(
        create_corpus_df(spark, with_near_copies)
    ).collect()
    assert sorted_rows(
        (doc_id, fingerprint % 2**64, min_doc_id)
        for doc_id, fingerprint, min_doc_id in groups
    ) == sorted_rows(expected_groups)


def test_deduplication_keeps_one_complete_row_per_group(
    spark, with_near_copies, expected_groups
):
    documents_df = create_corpus_df(spark, with_near_copies)
    deduplicated_df = drop_near_duplicates(documents_df)
    rows = zip(with_near_copies, expected_groups)
    expected = {
        (*row.values(), *CONFLICTING_COLUMNS)
        for row, (doc_id, _, min_doc_id) in rows
        if doc_id == min_doc_id
    }
    assert deduplicated_df.columns == documents_df.columns and sorted_rows(
        deduplicated_df.collect()
    ) == sorted_rows(expected)


def test_empty_input_has_no_groups(no_documents):
    assert (
        find_near_duplicate_groups(no_documents).collect()
        == drop_near_duplicates(no_documents).collect()
        == []
    )
