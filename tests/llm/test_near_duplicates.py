"""Tests for SimHash, the random projection forest and connected components against brute-force references."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.llm import golay, projection_forest, queries, simhash
from plumbline.llm.components import EDGE_SCHEMA, connected_components
from plumbline.llm.projection_forest import ForestConfig, find_near_duplicate_vectors
from plumbline.llm.simhash import SimHashConfig
from plumbline.llm.tasks import matrix_to_lists
from tests.llm.corpus import (
    documents,
    create_test_df,
    build_edge_case_documents,
    generate_prose,
)
from tests.results import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[pos : pos + 4]) for pos in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def brute_force_vector_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (node, adjacency[node].sum().item(), root, node == root)
        for node, root in roots.items()
    ]


def test_words_within_hamming_distance_two_share_golay_key():
    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2**11)
    keys = golay.find_nearby_codewords(words)[:, :, None]
    for first_bit, second_bit in product(range(golay.WORD_BITS), repeat=2):
        neighbor_keys = golay.find_nearby_codewords(
            words ^ (1 << first_bit | 1 << second_bit)
        )[:, None, :]
        assert ((keys == neighbor_keys) & (keys != golay.NO_KEY)).any(axis=(1, 2)).all()


def test_links_exactly_the_fingerprints_within_max_distance(spark):
    rng, pairs = Random(1), []
    for n_flips in [1, 2, 3, 4, 4, 4, 4, 5] * 500:
        fingerprint = rng.getrandbits(64)
        pairs.append(
            (
                fingerprint - 2**63,
                (fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)))
                - 2**63,
            )
        )
    fingerprints = create_test_df(
        spark, "fingerprint bigint", zip(np.ravel(pairs).tolist())
    ).select("fingerprint")
    expected = {(max(pair), min(pair)) for pair in pairs if distance(*pair) <= 4}
    assert set(collect_rows(simhash.link_fingerprints(fingerprints))) == expected


def test_tiled_comparison_of_dense_cluster_preserves_components(spark):
    rng = Random(2)
    cluster = {
        sum(1 << bit for bit in rng.sample(range(40, 63), 5)) for _ in range(400)
    }
    fingerprints = create_test_df(spark, "fingerprint bigint", zip(cluster)).select(
        "fingerprint"
    )
    edges = collect_rows(
        simhash.link_fingerprints(
            fingerprints, SimHashConfig(max_distance=2, block_rows=50)
        )
    )
    reference_edges = [
        pair for pair in combinations(cluster, 2) if distance(*pair) <= 2
    ]
    assert reference_edges and reference_connected_components(
        cluster, edges
    ) == reference_connected_components(cluster, reference_edges)


def test_large_cluster_forms_one_component_including_only_nearby_outliers(spark):
    cluster = spark.range(2**15).select(F.shiftleft("id", 43).alias("fingerprint"))
    # Each near outlier is four bits from one cluster member. The far ones are at least five from everything else.
    near = [5 << 43 | 0b1111, 900 << 43 | 0b1111 << 22]
    far = [7 << 43 | 0b11111 << 8, 0b11111 << 58]
    outliers = create_test_df(spark, "fingerprint bigint", zip(near + far)).select(
        "fingerprint"
    )
    roots = connected_components(simhash.link_fingerprints(cluster.union(outliers)))
    assert_rows_equal(
        roots, [(node, 0) for node in [*near, *(n << 43 for n in range(1, 2**15))]]
    )


def test_sample_document_groups_match_brute_force(spark, small_data):
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 4
    )
    groups = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in groups.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, small_data), expected)


def test_groups_and_deduplicates_edge_case_documents(spark):
    rows = [
        *build_edge_case_documents(),
        (None, generate_prose(2, 30).upper()),
        (100, generate_prose(0, 60_000) + " more"),
    ]
    group_ids = [0, 0, 0, 3, 4, 5, 6, 7, 8, None, 99, 99, 99, 8]
    signed_fingerprints = [
        (reference_simhash(text) + 2**63) % 2**64 - 2**63 for _, text in rows
    ]
    docs = documents(spark, rows)
    assert_rows_equal(
        simhash.find_near_duplicate_groups(docs),
        zip((row[0] for row in rows), signed_fingerprints, group_ids),
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated, collect_rows(documents(spark, [rows[0], *rows[3:11]]))
    )


def test_empty_inputs_return_no_groups_and_invalid_distance_raises(spark):
    assert_rows_equal(simhash.find_near_duplicate_groups(documents(spark, [])), [])
    assert_rows_equal(
        find_near_duplicate_vectors(create_test_df(spark, VECTORS_SCHEMA, [])), []
    )
    with pytest.raises(ValueError, match="distances"):
        SimHashConfig(max_distance=5)


def test_connected_components_merges_paths_and_star_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_nodes = Random(3).sample(range(300), 300)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(300, 500)),
        *((700, n) for n in range(500, 900)),
        (-1, -1),
    ]
    roots = reference_connected_components(range(900), edges[:-1])
    actual = connected_components(
        create_test_df(spark, EDGE_SCHEMA, edges).select("node", "parent")
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_forest_link_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((1_500, 32))
    near_duplicates = base_vectors[:400] + 0.2 * rng.standard_normal((400, 32))
    cluster = base_vectors[-1] + 0.1 * rng.standard_normal((500, 32))
    vectors = np.vstack(
        [base_vectors, near_duplicates, cluster, cluster[:50], 3 * base_vectors[:20]]
    )
    labels = np.where(np.arange(len(vectors)) % 10 == 7, 1, 0)
    df = create_test_df(
        spark,
        VECTORS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    actual = find_near_duplicate_vectors(df, ForestConfig(leaf_rows=32, block_rows=128))
    assert_rows_equal(actual, brute_force_vector_groups(vectors, labels))


def test_tight_cluster_with_boundary_vectors_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((12, 32))
    cluster = base_vectors[0] + 0.02 * rng.standard_normal((600, 32))
    boundary_vectors = base_vectors[0] + np.linspace(0.05, 0.35, 90)[
        :, None
    ] * rng.standard_normal((90, 32))
    vectors = np.vstack(
        [
            boundary_vectors,
            base_vectors,
            2 * base_vectors,
            cluster,
            cluster[:40],
            boundary_vectors[:10],
        ]
    )
    df = create_test_df(
        spark,
        VECTORS_SCHEMA,
        ((vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())),
    )
    actual = find_near_duplicate_vectors(df, ForestConfig(block_rows=64))
    assert_rows_equal(actual, brute_force_vector_groups(vectors, np.ones(len(vectors))))


def test_counts_links_in_large_tight_cluster_without_pairwise_comparison(spark):
    # Pairwise comparison would evaluate over a billion pairs per tree.
    size = 50_000
    jittered = F.array(F.lit(1.0), F.sin("id") / 100, F.cos(F.col("id") * 3) / 100)
    df = (
        spark.range(size)
        .select("id", jittered, F.lit(1))
        .toDF("vec_id", "embedding", "label")
    )
    actual = (
        find_near_duplicate_vectors(df, ForestConfig(trees=2))
        .groupBy("n_links", "component_id", "kept")
        .count()
    )
    assert_rows_equal(actual, [(size - 1, 0, True, 1), (size - 1, 0, False, size - 1)])


def generate_clustered_vectors(
    size: int, mean_cosine: float, n_pairs: int = 0
) -> np.ndarray:
    """Generate unit vectors clustered around one axis.

    Appends a near-duplicate of each of the first ``n_pairs`` vectors, just above the cosine similarity threshold.
    """
    rng = np.random.default_rng(7)
    residual_variance = 1 - mean_cosine
    directions = rng.standard_normal((size, 63))
    tangents = rng.standard_normal((n_pairs, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    tangents -= directions[:n_pairs] * np.sum(
        tangents * directions[:n_pairs], axis=1, keepdims=True
    )
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    residual_cosine = (0.981 - mean_cosine) / residual_variance
    directions = np.vstack(
        [
            directions,
            residual_cosine * directions[:n_pairs]
            + math.sqrt(1 - residual_cosine**2) * tangents,
        ]
    )
    return np.column_stack(
        [
            np.full(len(directions), math.sqrt(mean_cosine)),
            math.sqrt(residual_variance) * directions,
        ]
    )


def create_single_label_df(spark, vectors: np.ndarray):
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": matrix_to_lists(vectors)}
    )
    return spark.createDataFrame(table).withColumn("label", F.lit(1))


def test_anisotropic_vectors_have_bounded_leaf_size_and_high_recall(spark, monkeypatch):
    original_grow_leaves = projection_forest._grow_leaves
    captured = []
    size = 6_000
    n_pairs = 400
    monkeypatch.setattr(
        projection_forest,
        "_grow_leaves",
        lambda *args: captured.extend(original_grow_leaves(*args)) or captured,
    )
    actual = find_near_duplicate_vectors(
        create_single_label_df(spark, generate_clustered_vectors(size, 0.92, n_pairs)),
        ForestConfig(block_rows=128),
    )
    duplicates = collect_rows(actual.filter("NOT kept"))
    assert all(
        vec_id - size == root and n_links == 1
        for vec_id, n_links, root, _ in duplicates
    )
    assert len(duplicates) >= 0.9 * n_pairs
    assert captured[0].agg(F.max("size")).first()[0] <= 2 * 128


def test_loose_cluster_is_compared_once_across_all_trees(spark, monkeypatch):
    original_compare = projection_forest.compare_in_tiles
    row_counts = []
    vectors = generate_clustered_vectors(700, 0.978)

    def compare_spy(members, *args):
        row_counts.append(members.count())
        return original_compare(members, *args)

    monkeypatch.setattr(projection_forest, "compare_in_tiles", compare_spy)
    actual = find_near_duplicate_vectors(
        create_single_label_df(spark, vectors), ForestConfig(block_rows=128)
    )
    assert_rows_equal(actual, brute_force_vector_groups(vectors, np.ones(700)))
    assert row_counts == [700, 700]


def test_high_recall_on_sample_embeddings_with_noisy_copies(
    spark, large_data, tmp_path
):
    table = pq.read_table(f"{large_data}/embeddings.parquet").to_pydict()
    samples = np.array(table["embedding"])
    labels = np.tile(table["label"], 2)
    noise = np.random.default_rng(6).standard_normal(samples.shape) * samples.std(
        axis=1, keepdims=True
    )
    vectors = np.vstack([samples, samples + 0.2 * noise])
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": vectors.tolist(),
        "label": labels,
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")

    # The noisy copies fall on both sides of the similarity threshold, where links are hardest to find.
    actual_counts = np.array(
        sorted(collect_rows(queries.embedding_groups(spark, str(tmp_path))))
    )[:, 1]
    expected_counts = np.array(brute_force_vector_groups(vectors, labels))[:, 1]
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.99 * expected_counts.sum() > 1_000


def test_invalid_and_incompatible_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        *[
            (20, [1.0, 0.0], None),
            (21, [1.0, 0.0], None),
            (22, [1.0, 0.0], 2),
            (23, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (30, [1.0, 0.0], 1),
            (30, [1.0, 0.0], 1),
            (31, [1e300, 0.0], 1),
            (32, [1e-300, 1e-301], 1),
        ],
        (None, [1.0, 0.0], 1),
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 20, 21, 22, 23]]
    linked = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    actual = find_near_duplicate_vectors(create_test_df(spark, VECTORS_SCHEMA, rows))
    assert_rows_equal(actual, [*singletons, *linked, (None, 0, None, False)])
