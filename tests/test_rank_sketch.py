"""Tests comparing ROC and precision-recall AUCs from merged rank sketches with exact values."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from learnframe.kernels.rank_sketch import RankSketch, curve_areas
from tests.brute_force import exact_curve_areas

RNG = np.random.default_rng(1)
NORMAL_SCORES = RNG.normal(size=(2, 100_000)) + [[1], [0]]
SCORES = {
    "smooth": NORMAL_SCORES,
    "ties": NORMAL_SCORES.round(1),
    "ascending": np.sort(NORMAL_SCORES),
    "descending": -np.sort(-NORMAL_SCORES),
    "rare positives": (NORMAL_SCORES[0, :300] + 2.5, NORMAL_SCORES[1]),
    "crowded beside outliers": np.where(
        abs(NORMAL_SCORES) > 3, 1e300 * NORMAL_SCORES, 1 + 1e-12 * NORMAL_SCORES
    ),
}


def build_merged_sketch(
    scores: np.ndarray, num_parts: int, rank_error: float, max_keys: int
) -> RankSketch:
    exact_sketches = map(RankSketch.of, np.array_split(scores, num_parts))
    sketches = (sketch.thinned(rank_error / 2, 10**6) for sketch in exact_sketches)
    merged = reduce(
        lambda acc, sketch: acc.merged(sketch).thinned(rank_error, max_keys), sketches
    )
    return RankSketch.from_bytes(merged.to_bytes())


@pytest.mark.parametrize("name", SCORES)
def test_auc_error_and_sketch_size_stay_bounded_after_many_merges(name):
    sketches = [
        build_merged_sketch(scores, 100, 0.004, 25_000) for scores in SCORES[name]
    ]
    estimated = curve_areas(*sketches)
    exact = exact_curve_areas(*SCORES[name])
    assert max(len(sketch.keys) for sketch in sketches) < 4000
    assert (
        abs(estimated["roc_area"] - exact["roc_area"])
        <= estimated["roc_error"] + 1e-12
        <= 0.002
    )
    assert (
        abs(estimated["prc_area"] - exact["prc_area"])
        <= estimated["prc_error"] + 1e-12
        <= 0.004
    )


@given(*[st.lists(st.integers(-30, 30), max_size=200)] * 2, st.integers(2, 40))
def test_reported_error_bounds_hold_for_tiny_sketches(positives, negatives, max_keys):
    scores = [np.array(class_scores, float) for class_scores in (positives, negatives)]
    sketches = [
        build_merged_sketch(class_scores, 5, 0.05, max_keys) for class_scores in scores
    ]
    assert [sketch.rows for sketch in sketches] == [len(positives), len(negatives)]
    assert max(len(sketch.keys) for sketch in sketches) <= max_keys
    estimated = curve_areas(*sketches)
    for metric, exact in exact_curve_areas(*scores).items():
        error_bound = estimated[metric.replace("area", "error")] or 0
        assert estimated[metric] == (
            None if exact is None else pytest.approx(exact, abs=error_bound + 1e-12)
        )
