from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from repocensus.llm import embedding_dedup, multi_index, vector_codes
from repocensus.llm.embedding_dedup import near_duplicate_vectors
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings
from tests.llm.corpora import connected_components, make_df


def embeddings(spark, rows, element_type=pa.float64()):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def partners(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    noise = l2_normalise(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + (1 - cosine**2) ** 0.5 * noise


def brute_force_embedding_dedup(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


@pytest.fixture
def sent_to_tiles(monkeypatch):
    """Provide a function that returns the inputs to the quantised screening and exact verification stages."""
    apply_spy = mock.Mock(wraps=embedding_dedup.shards.apply_to_groups)
    monkeypatch.setattr(embedding_dedup, "shards", mock.Mock(apply_to_groups=apply_spy))
    return lambda: [call.args[0] for call in apply_spy.call_args_list]


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0, 0, 0],
        [0, -0.0, 0],
        [1, None, 0],
        [1, np.nan, 0],
        [1, np.nan, 0],
        [-np.inf, 1, 0],
    ]
    rows = list(
        enumerate(
            [
                [1, 0, 0],
                [1, 0, 0],
                [1e300, 1e299, 0],
                [1e-300, 0, 0],
                [-1, 0, 0],
                [1, 0],
                [2, 0],
            ],
            1,
        )
    )
    # This pair's cosine similarity is exactly the threshold, 19 / 20.
    rows += [(8, [1, 0, 0, 0, 0]), (9, [19, 6, 1, 1, 1])]
    rows += [
        (10, [1.0] * 20_000),
        (11, [0, 1, 0]),
        (11, [0, 1, 0]),
        (None, [1, 0, 0]),
        *enumerate(invalid, 20),
    ]
    expected = [(n, 3, 1, n == 1) for n in (1, 2, 3, 4)] + [
        (n, 1, n // 2 * 2, n % 2 == 0) for n in (6, 7, 8, 9)
    ]
    expected += [(n, 0, n, True) for n in (5, 10, 11, *range(20, 28))]
    assert_same_rows(near_duplicate_vectors(embeddings(spark, rows)), expected)


def test_recall_against_brute_force_just_above_threshold(spark):
    rng = np.random.default_rng(0)
    bases = l2_normalise(rng.normal(size=(2_500, 64)))
    vectors = np.vstack(
        [
            bases,
            partners(bases[:1_500], 0.951, rng),
            partners(bases[1_500:], 0.949, rng),
        ]
    )
    vectors = vectors.astype(np.float32)
    df = embeddings(spark, list(enumerate(vectors.tolist())), pa.float32())
    actual = np.array(
        sorted(
            near_duplicate_vectors(df, cell_size=8)
            .select("vec_id", "n_links")
            .collect()
        )
    )[:, 1]
    expected = np.array(
        [
            n_links
            for _, n_links, _, _ in brute_force_embedding_dedup(vectors.astype(float))
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 0


def test_loose_and_tight_clusters_match_brute_force_across_cells_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 25)
    monkeypatch.setattr(multi_index, "margin_for", lambda *_: 0.8)
    rng = np.random.default_rng(1)
    loose, tight = (
        partners(l2_normalise(np.ones((150, 16))), cosine, rng)
        for cosine in (0.97, 0.995)
    )
    distant = partners(l2_normalise(np.tile(rng.normal(size=16), (80, 1))), 0.995, rng)
    groups = [
        loose,
        loose[:20],
        loose[[0] * 60],
        tight,
        distant,
        distant[:9],
        rng.normal(size=(200, 16)),
    ]
    vectors = rng.permutation(np.vstack(groups))
    with settings(spark, LARGE_DATA_CONF):
        result_df = near_duplicate_vectors(
            embeddings(spark, list(enumerate(vectors.tolist()))), cell_size=16
        )
        assert_same_rows(result_df, brute_force_embedding_dedup(vectors))


def test_large_near_duplicate_cluster_skips_pairwise_comparison(
    spark, monkeypatch, sent_to_tiles
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIDE", 200)
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            partners(l2_normalise(np.ones((3_000, 64))), 0.995, rng),
            rng.normal(size=(6_000, 64)),
        ]
    )
    result_df = near_duplicate_vectors(
        embeddings(spark, list(enumerate(vectors.tolist())))
    )
    assert_same_rows(
        result_df,
        [(n, 2_999, 0, n == 0) if n < 3_000 else (n, 0, n, True) for n in range(9_000)],
    )
    for stage_df in sent_to_tiles():
        cluster_by_tile = stage_df.filter("id < 3000").groupBy(
            "cell", "host_part", "guest_part"
        )
        assert (
            cluster_by_tile.agg(expr("some(is_host) and some(is_guest) as meet"))
            .filter("meet")
            .isEmpty()
        )


def test_only_candidates_reach_exact_cosine_verification(spark, sent_to_tiles):
    rng = np.random.default_rng(4)
    bases = l2_normalise(rng.normal(size=(400, 64)))
    vectors = np.vstack(
        [
            bases,
            partners(bases[:20], 0.95 + 1e-9, rng),
            partners(bases[20:40], 0.95 - 1e-9, rng),
        ]
    )
    rows = list(enumerate(vectors.tolist()))
    assert_same_rows(
        near_duplicate_vectors(embeddings(spark, rows + rows[:5]), cell_size=500),
        brute_force_embedding_dedup(vectors),
    )
    screened_df, verified_df = sent_to_tiles()
    assert "embedding" not in screened_df.columns
    assert sorted(row.id for row in verified_df.select("id").collect()) == [
        *range(40),
        *range(400, 440),
    ]


@pytest.mark.parametrize("width", [2, 3, 64, 1_000])
@pytest.mark.parametrize("cosine", [0.1, 0.95, 1.0])
def test_quantised_screening_has_no_false_negatives_at_threshold(width, cosine):
    rng = np.random.default_rng(width)
    # A heavy-tailed distribution lets a few components dominate, which is the worst case for quantisation.
    left = l2_normalise(rng.standard_cauchy(size=(2_000, width)))
    codes, errors = zip(*map(vector_codes.encode, (left, partners(left, cosine, rng))))
    approx_cosines = np.multiply(*map(vector_codes.decode, codes)).sum(axis=1)
    assert vector_codes.may_reach_threshold(cosine, approx_cosines, sum(errors)).all()


@pytest.mark.parametrize("margin", [0, 0.1, 0.4, 10])
def test_probes_nearest_cells_in_distance_order(margin):
    rng = np.random.default_rng(2)
    vectors = l2_normalise(rng.normal(size=(60, 9)))
    grid = multi_index.train_grid(vectors, 5, rng)
    centroids = np.array(
        [np.append(first, second) for first in grid.first for second in grid.second]
    )
    rows, cells = multi_index.probe_cells(grid, vectors, margin)
    for row, vector in enumerate(vectors):
        distances = np.square(centroids - vector).sum(axis=1)
        expected = [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= min(distances) + margin
        ]
        assert cells[rows == row].tolist() == expected


def test_empty_input(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
