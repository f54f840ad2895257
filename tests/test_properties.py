"""Property-based tests for executor-side NumPy code, using inputs with ties, duplicates and large offsets."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duskline.operators.box_tree import BoxTree
from duskline.operators.moments import VectorMoments
from tests.plain import geometry as plain

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
radii = st.sampled_from([0.0, 0.1, 0.2, 0.5, 3.0])


@st.composite
def lattices(draw, max_points=900):
    """Generate points on a grid with 0.1 spacing, with an optional large offset and up to two outliers."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    shape = draw(st.integers(4, max_points)), draw(st.integers(1, 5))
    vectors = 0.1 * rng.integers(
        0, draw(st.sampled_from([1, 3, 12, 200])), shape
    ) + draw(st.sampled_from([0, 1e6]))
    vectors[: draw(st.integers(0, 2))] += 1e7
    return vectors


@deterministic_settings
@given(lattices(), radii)
def test_box_tree_finds_all_points_within_radius(vectors, radius):
    tree = BoxTree.fit(vectors, leaf_points=5)
    candidate_mask = np.zeros((len(vectors), len(vectors)), bool)
    for leaf, query_indices in tree.near(vectors, np.full(len(vectors), radius)):
        candidate_mask[np.ix_(query_indices, tree.members(leaf))] = True
    assert candidate_mask[plain.pairwise_distances(vectors) <= radius].all()


@deterministic_settings
@given(st.integers(0, 2**32), st.integers(1, 59))
def test_merged_moments_match_full_dataset(seed, split_index):
    samples = pd.DataFrame(
        np.sort(np.random.default_rng(seed).exponential(size=(60, 3)), axis=0)
    )
    merged = VectorMoments.of(samples.to_numpy()[:split_index]).merge(
        VectorMoments.of(samples.to_numpy()[split_index:])
    )
    assert merged.variances == pytest.approx(samples.var(ddof=0).to_numpy())
    assert merged.correlations == pytest.approx(samples.corr().to_numpy())
    assert merged.skews == pytest.approx(samples.skew().to_numpy())
