"""Tests for near-duplicate text and vector detection against a brute-force pairwise reference."""

import math
import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.llm import jobs, tiles
from stockwright.llm.binary_codes import (
    Quantizer,
    nearest_cells,
    estimate_num_probes,
    normalize_vectors,
)
from stockwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stockwright.llm.odd_sketches import Sketcher
from stockwright.llm.similar_vectors import find_similar_vectors
from stockwright.llm.spreading import fit_isotropy_transform
from stockwright.operators import relational
from tests.llm.support import (
    create_documents_df,
    collect_sorted,
    generate_text,
    load_sample_table,
    create_df,
)
from tests.support import collect_tuples, sample

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def reference_near_duplicates(texts, shingle_size, threshold):
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_size, 0) + bool(words))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in enumerate(find_component_roots(len(shingles), edges))
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "bb")
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "threshold", "block_size"), [(3, 0.85, 8), (5, 0.8, 256)]
)
def test_text_clusters_match_brute_force(spark, size, threshold, block_size):
    rng = Random(size)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 120)]
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(90)
    ] + edit_chain
    texts += [f"{base_text[:400]} {generate_text(rng, 25)}" for _ in range(40)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 99),
        long_text[:150_000] + generate_text(rng, 9000),
    ]
    texts += [None, None, "", " \t", "One", "oNE\n", "one two", "É", "é"]
    texts += ["a\xa0b", "a b", "a a a a"]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        shingle_words=size,
        threshold=threshold,
        block_size=block_size,
    )
    assert collect_tuples(result_df) == reference_near_duplicates(
        texts, size, threshold
    )


def test_sample_document_clusters_match_brute_force(spark):
    texts = [
        row.text
        for row in collect_sorted(load_sample_table(spark, "sf0.001", "documents"))
    ]
    expected = reference_near_duplicates(texts, 3, 0.85)
    assert collect_tuples(jobs.text_duplicates(spark, sample("sf0.001"))) == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_threshold_is_inclusive_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 0)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(num_words))
        for prefix, num_words in (("a", 102), ("a", 87), ("b", 102), ("b", 86))
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), shingle_words=3, threshold=0.85
    )
    assert collect_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_text_dedup_handles_null_keys_duplicate_rows_and_column_collisions(spark):
    rows = [(5, "a b"), (5, "a b"), (7, "A b"), (None, "a b"), (-1, None), (-1, None)]
    colliding_columns = dict.fromkeys(
        ["id", "kept", "row", "n", "digest"], F.lit("own")
    )
    docs_df = create_df(spark, rows, "doc_id long, text string").withColumns(
        colliding_columns
    )
    assert collect_tuples(find_near_duplicates(docs_df)) == [
        (-1, 0, -1, True),
        (-1, 0, -1, True),
        (5, 1, 5, True),
        (5, 1, 5, True),
        (7, 1, 5, False),
        (None, 1, None, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "kept") == [
        (-1, "own"),
        (5, "own"),
        (None, "own"),
    ]


def test_empty_tables_have_no_duplicates(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert find_similar_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_odd_sketches_estimate_high_similarity_and_retain_pairs_at_threshold():
    sketcher = Sketcher(0.85)
    hashes = np.random.default_rng(0).integers(0, 2**64, (2000, 200), "u8")
    left_bands, left = sketcher.sketch(list(hashes[:, :185]))
    right_bands, right = sketcher.sketch(list(hashes[:, 15:]))
    estimates = sketcher.estimate(left, right)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005) and estimates.std() < 0.03
    assert estimates.min() >= sketcher.least_estimate() > 0.7
    assert (left_bands == right_bands).any(axis=1).all()
    assert sketcher.estimate(left, right[::-1]).max() < sketcher.least_estimate()


def test_skewed_group_is_tiled_so_each_pair_is_compared_once(spark):
    members_df = spark.range(1500).selectExpr(
        "IF(id % 3 = 0, 0, id) AS group", "id", "1 AS load"
    )
    num_blocks = F.col("blocks")
    tiled_df = tiles.assign_cross_tiles(
        tiles.with_block_counts(members_df, 50),
        tiles.assign_block(num_blocks),
        num_blocks,
    )

    def count_rows_and_pairs(batch):
        left = batch.side_sizes("left")
        right = batch.side_sizes("right")
        row_counts = np.diff(batch.bounds)
        pair_counts = np.where(
            left + right > row_counts, left * (left - 1) // 2, left * right
        )
        return pa.record_batch({"rows": row_counts, "pairs": pair_counts})

    tile_stats = tiles.map_tiles(
        tiled_df, count_rows_and_pairs, "rows long, pairs long"
    ).collect()
    assert max(row.rows for row in tile_stats) < 150
    assert sum(row.pairs for row in tile_stats) == math.comb(500, 2)


def generate_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("dimensions", "block_size"), [(64, 16), (4, 1024)])
def test_similar_vectors_match_brute_force(spark, dimensions, block_size):
    rng = np.random.default_rng(dimensions)
    base_vectors = normalize_vectors(rng.normal(size=(100, dimensions)))
    cluster = generate_vectors_at_cosine(
        rng, base_vectors[[0] * 120], rng.uniform(0.92, 1, (120, 1))
    )
    borderline = [
        generate_vectors_at_cosine(rng, base_vectors[:50], cosine)
        for cosine in (0.930001, 0.929999)
    ]
    vectors = np.vstack(
        [base_vectors, *borderline, cluster, cluster[:20], 7 * cluster[:20]]
    )
    labels = (np.arange(len(vectors)) % 10 == 3).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_component_roots(len(unit_vectors), np.argwhere(np.triu(adjacency)))
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]
    vectors_df = create_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    assert (
        collect_tuples(
            find_similar_vectors(vectors_df, within="label", block_size=block_size)
        )
        == expected
    )


def test_vector_dedup_handles_invalid_vectors_duplicate_rows_and_column_collisions(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(1, [1e300, 0.0], 1), (2, [1e-300, 0.0], 1), (2, [1e-300, 0.0], 1)]
    rows += [(None, [1.0, 0.0], 1)]
    colliding_columns = dict.fromkeys(["id", "vector", "kept", "digest"], F.lit("own"))
    result_df = find_similar_vectors(
        create_df(spark, rows, VECTOR_SCHEMA).withColumns(colliding_columns),
        within="label",
    )
    expected_matches = [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False)]
    assert collect_tuples(result_df) == [
        *expected_matches,
        *expected_singletons,
        (None, 0, None, True),
    ]


@pytest.mark.parametrize(("dimensions", "cosine"), [(32, 0.9), (128, 0.99)])
def test_quantizer_estimates_are_unbiased_and_match_standard_error(dimensions, cosine):
    rng = np.random.default_rng(1)
    unit_vector = normalize_vectors(rng.normal(size=(1, dimensions)))
    neighbor = generate_vectors_at_cosine(rng, unit_vector, cosine)
    z_scores = []
    for seed in range(300):
        quantizer = Quantizer(dimensions, seed)
        codes = quantizer.encode(unit_vector), quantizer.encode(neighbor)
        error = quantizer.estimate(*codes) - cosine
        z_scores.append(error / quantizer.standard_errors(*codes, cosine))
    assert abs(np.mean(z_scores)) < 0.2 and 0.85 < np.std(z_scores) < 1.15


def test_binary_codes_prune_unrelated_pairs_and_retain_pairs_at_threshold():
    rng = np.random.default_rng(3)
    quantizer = Quantizer(64, 0)
    unit_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    codes = quantizer.encode(unit_vectors), quantizer.encode(
        generate_vectors_at_cosine(rng, unit_vectors, 0.93)
    )
    is_candidate = (
        quantizer.estimate(*codes) + 6 * quantizer.standard_errors(*codes, 0.93) >= 0.93
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 2010


def test_matches_are_merged_for_distinct_vectors_with_same_key(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [0.1, 1.0], 1),
    ]
    result_df = find_similar_vectors(
        create_df(spark, rows, VECTOR_SCHEMA), within="label"
    )
    assert collect_tuples(result_df) == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 1, 1, False),
        (3, 1, 1, False),
    ]


@pytest.mark.parametrize("cells", [256, 5000])
def test_pairs_at_threshold_share_a_cell_and_unrelated_pairs_rarely_collide(cells):
    rng = np.random.default_rng(2)
    num_probes = estimate_num_probes(cells, 0.93, 1e-4)
    unit_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    left = nearest_cells(unit_vectors, cells, num_probes, 0)[:, :, None]
    right = nearest_cells(
        generate_vectors_at_cosine(rng, unit_vectors, 0.93), cells, num_probes, 0
    )[:, None, :]
    assert (left == right).any(axis=(1, 2)).mean() > 0.999
    assert (left == right[::-1]).any(axis=(1, 2)).mean() < 2 * num_probes**2 / cells


def generate_clustered_vectors(rng, count, dimensions, mean_cosine):
    return generate_vectors_at_cosine(
        rng, np.eye(1, dimensions).repeat(count, axis=0), mean_cosine**0.5
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_cells_partition_single_anisotropic_cluster(mean_cosine):
    rng, num_cells = np.random.default_rng(4), 16_000
    unit_vectors = generate_clustered_vectors(rng, 1500, 768, mean_cosine)
    # Worst case: each neighbor has cosine similarity 0.93 and the same angle to the cluster axis.
    neighbors = unit_vectors.copy()
    radius = (1 - mean_cosine) ** 0.5
    neighbors[:, 1:] = radius * generate_vectors_at_cosine(
        rng, unit_vectors[:, 1:] / radius, 1 - 0.07 / radius**2
    )
    transform = fit_isotropy_transform(unit_vectors, 0.93)
    num_probes = estimate_num_probes(num_cells, transform.cosine_after(0.93), 0.03)
    left, right = (
        nearest_cells(transform(side), num_cells, num_probes, 0)
        for side in (unit_vectors, neighbors)
    )
    assert (left[:, :, None] == right[:, None]).any(axis=(1, 2)).mean() > 0.93
    assert (left[:, :, None] == right[::-1, None]).any(axis=(1, 2)).mean() < 0.05


@pytest.mark.parametrize(("topics", "dimensions"), [(2, 64), (5, 768), (60, 768)])
def test_cells_partition_multiple_clusters_and_retain_pairs_at_any_angle_to_axis(
    topics, dimensions
):
    rng = np.random.default_rng(topics)
    num_cells = 16_000
    axes = normalize_vectors(rng.normal(size=(topics, dimensions)))[
        np.arange(1500) % topics
    ]
    train_vectors, unit_vectors, unrelated = (
        generate_vectors_at_cosine(rng, axes, 0.7**0.5) for _ in range(3)
    )
    transform = fit_isotropy_transform(train_vectors, 0.93)
    num_probes = estimate_num_probes(num_cells, transform.cosine_after(0.93), 0.03)

    def compute_collision_rate(*sides):
        left, right = (
            nearest_cells(transform(side), num_cells, num_probes, 0) for side in sides
        )
        return (left[:, :, None] == right[:, None]).any(axis=(1, 2)).mean()

    assert (
        len(transform.axes) == topics
        and compute_collision_rate(unit_vectors, unrelated) < 0.05
    )
    for vectors in (
        unit_vectors,
        generate_vectors_at_cosine(rng, axes, rng.uniform(0.8, 1, (1500, 1))),
    ):
        assert (
            compute_collision_rate(
                vectors, generate_vectors_at_cosine(rng, vectors, 0.93)
            )
            > 0.93
        )


def test_isotropy_transform_is_skipped_for_isotropic_vectors_and_near_duplicates():
    rng = np.random.default_rng(6)
    isotropic = normalize_vectors(rng.normal(size=(1000, 64)))
    cluster = generate_vectors_at_cosine(rng, isotropic[[0] * 500], 0.98)
    assert not any(
        fit_isotropy_transform(vectors, 0.93)
        for vectors in (isotropic, cluster, np.vstack([cluster, isotropic]))
    )


def test_finds_similar_vectors_within_anisotropic_cluster(spark):
    rng = np.random.default_rng(5)
    unit_vectors = generate_clustered_vectors(rng, 600, 256, 0.7)
    vectors = np.vstack(
        [unit_vectors, generate_vectors_at_cosine(rng, unit_vectors[:200], 0.94)]
    )
    vectors_df = create_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    duplicates = collect_tuples(
        find_similar_vectors(vectors_df).filter("NOT kept"), "vec_id", "component_id"
    )
    assert len(duplicates) >= 190 and all(key == root + 600 for key, root in duplicates)
