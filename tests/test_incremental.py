"""Tests for incremental learning schemes against reference implementations that retain all rows."""

import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from learnframe import (
    Field,
    Header,
    InputError,
    Model,
    ModelError,
    SettingsError,
    TrainingSettings,
    fit,
    load_model,
    nominal,
    numeric,
    save_model,
    score,
    score_and_learn,
    train,
)
from learnframe.kernels.histograms import between, compact_histogram, to_sortable_keys
from learnframe.plans import passes, turns
from learnframe.schemes import (
    BisectingKMeans,
    GrowingClusters,
    HoeffdingTree,
    LinearRegression,
    RecursiveLeastSquares,
)
from learnframe.sources.model_store import serialize_model, deserialize_model
from tests.brute_force import prequential_ridge
from tests.helpers import assert_same_rows, group_rows, collect_rows

LABELS = ("no", "maybe", "yes")
VERDICT_HEADER = Header(
    [*numeric("a", "b"), nominal("shade")], nominal("verdict", LABELS), ["site"]
)
TREE = HoeffdingTree(first_rows=100, growth=0.6, error=0.01, tie=0.15)
PROBABILITY_COLUMNS = [f"verdict_{label}_predicted_prob" for label in LABELS]


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    """Split the hot site's later blocks into several chunks to exercise tree aggregation."""
    monkeypatch.setattr(turns, "PIECE_ROWS", 520)
    monkeypatch.setattr(passes, "FAN_IN", 2)


def frame(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3)


@pytest.fixture(scope="module")
def cases() -> list[dict]:
    rng, rows = np.random.default_rng(3), []
    for i in range(3900):
        a, b = rng.integers(-20, 20, 2) / 4
        shade = str(rng.choice(["red", "green", "blue", "grey"][: 3 + (i > 900)]))
        signal = a + abs(b) + 3 * (shade == "green") + rng.normal()
        rows.append(
            {
                "id": 7 * i,
                "site": "hot" if i % 10 else f"cold{i % 20}",
                "a": None if rng.random() < 0.1 else 1e6 + a,
                "b": b,
                "shade": None if rng.random() < 0.1 else shade,
                "verdict": None if i % 41 == 3 else LABELS[np.digitize(signal, [2, 6])],
                "level": None if i % 41 == 3 else signal,
            }
        )
    return rows


class ReferenceHoeffdingTree:
    """Brute-force Hoeffding tree that stores each leaf's rows and evaluates every split on them."""

    def __init__(self, inherited=()):
        self.counts = Counter(row["verdict"] for row in inherited)
        self.rows = []
        self.goes_left = None
        self.sides = ()

    def leaf(self, row):
        return self.sides[not self.goes_left(row)].leaf(row) if self.sides else self

    def shares(self, row) -> list[float]:
        counts = np.array([self.leaf(row).counts[label] + 1 for label in LABELS])
        return list(counts / counts.sum())

    def in_turn(self, rows):
        num_trained, block_end = 0, TREE.first_rows
        for row in rows:
            yield self.shares(row)
            if row["verdict"]:
                self.leaf(row).rows.append(row)
                self.leaf(row).counts[row["verdict"]] += 1
                if (num_trained := num_trained + 1) == block_end:
                    block_end += max(
                        TREE.first_rows, math.ceil(TREE.growth * num_trained)
                    )
                    self.review(num_trained)

    def splits(self) -> list[dict]:
        child_splits = [split for child in self.sides for split in child.splits()]
        return [self.evidence, *child_splits] if self.sides else []

    def review(self, num_trained):
        if self.sides or not self.rows:
            return [child.review(num_trained) for child in self.sides]
        best_per_field = [
            max(self.tests(name), key=self.gain) for name in ("a", "b", "shade")
        ]
        *_, second_best, best = sorted(best_per_field, key=self.gain)
        bound = math.log2(3) * math.sqrt(
            math.log(1 / TREE.error) / (2 * len(self.rows))
        )
        if self.gain(best) > 1e-9 and (
            self.gain(best) - self.gain(second_best) > bound or bound < 0.15
        ):
            self.goes_left, self.sides = best, list(
                map(ReferenceHoeffdingTree, self.parted(best))
            )
            self.evidence = {
                "field_name": ("a", "b", "shade")[best_per_field.index(best)],
                "split_after": num_trained,
                "leaf_rows": len(self.rows),
                "gain": self.gain(best),
                "next_gain": self.gain(second_best),
                "bound": bound,
            }

    def tests(self, name):
        by_value = group_rows(self.rows, name)
        missing_rows = by_value.pop(None, None)
        majority_label = max(LABELS, key=[row["verdict"] for row in self.rows].count)
        rank = {
            v: np.mean([r["verdict"] == majority_label for r in group])
            for v, group in by_value.items()
        }
        rank = rank.get if name == "shade" else lambda value: value
        ranks = sorted(set(map(rank, by_value)))
        for threshold in np.add(ranks, [*ranks[1:], math.inf]) / 2:
            twice_left_count = 2 * sum(
                len(group) for v, group in by_value.items() if rank(v) <= threshold
            )
            for default_left in (
                (False, True) if missing_rows else [twice_left_count >= len(self.rows)]
            ):
                yield lambda row, threshold=threshold, default_left=default_left: (
                    default_left
                    if rank(row[name]) is None
                    else rank(row[name]) <= threshold
                )

    def parted(self, goes_left):
        return [
            [row for row in self.rows if goes_left(row) == is_left]
            for is_left in (True, False)
        ]

    def gain(self, goes_left) -> float:
        def total_entropy(rows):
            counts = Counter(row["verdict"] for row in rows).values()
            return sum(n * math.log2(len(rows) / n) for n in counts)

        branches = self.parted(goes_left)
        meets_min_size = min(map(len, branches)) > 0.01 * len(self.rows)
        return (
            meets_min_size
            * (total_entropy(self.rows) - sum(map(total_entropy, branches)))
            / len(self.rows)
        )


@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1), st.data()
)
def test_histograms_merge_exactly_and_stay_bounded(values, data):
    def build_histogram(*tables):
        table = np.vstack(tables)
        return compact_histogram(table, 4, np.ones(len(table), bool))

    keys = to_sortable_keys(np.array(values))
    entries = np.column_stack([0 * keys, 0 * keys, keys, 0 * keys + 1])
    split_idx = data.draw(st.integers(0, len(values)))
    expected = build_histogram(entries)
    assert np.array_equal(
        build_histogram(
            build_histogram(entries[split_idx:]), build_histogram(entries[:split_idx])
        ),
        expected,
    )
    assert len(expected) <= 4
    for lower, upper, cumulative_count in zip(
        expected, expected[1:], expected[:, -1].cumsum()
    ):
        assert (
            sum(value <= between(lower, upper) for value in values) == cumulative_count
        )


def test_tree_trained_on_two_batches_matches_reference(spark, cases, tmp_path):
    first_df = frame(spark, cases[:777])
    second_df = frame(spark, cases[777:])
    first_scored_df, model = score_and_learn(
        first_df, Model.untrained(TREE, first_df, VERDICT_HEADER, "id"), "id", True
    )
    save_model(model, str(tmp_path))
    second_scored_df, model = score_and_learn(
        second_df, load_model(spark, str(tmp_path)), "id", True
    )
    expected_prequential = []
    expected_final = []
    expected_splits = []
    for site, rows in group_rows(cases, "site").items():
        reference = ReferenceHoeffdingTree()
        for probabilities, row in zip(reference.in_turn(rows), rows):
            expected_prequential.append(
                {"id": row["id"]} | dict(zip(PROBABILITY_COLUMNS, probabilities))
            )
        expected_final += [
            {"id": row["id"]} | dict(zip(PROBABILITY_COLUMNS, reference.shares(row)))
            for row in rows
        ]
        expected_splits += [{"site": site} | split for split in reference.splits()]
    assert_same_rows(
        collect_rows(
            first_scored_df.union(second_scored_df).select("id", *PROBABILITY_COLUMNS)
        ),
        expected_prequential,
    )
    assert_same_rows(
        collect_rows(
            TREE.splits(model.parts, model.header).select(*expected_splits[0])
        ),
        expected_splits,
    )
    final_df = score(
        frame(spark, cases),
        deserialize_model(spark, serialize_model(model)),
        True,
        detail="leaf",
    )
    assert_same_rows(
        collect_rows(final_df.select("id", *PROBABILITY_COLUMNS)), expected_final
    )
    assert final_df.select("leaf").distinct().count() > 6


def test_tree_at_max_leaves_stops_growing_and_drops_histograms(spark, cases):
    scheme = HoeffdingTree(first_rows=100, growth=3, tie=0.5, max_leaves=3)
    settings = TrainingSettings(scheme, "prequential", "id")
    result = train(
        frame(spark, cases),
        Header(VERDICT_HEADER.predictors[:2], VERDICT_HEADER.target),
        settings,
    )
    (state,) = collect_rows(result.model.parts["states"])
    (nodes,) = json.loads(state["parameters"])["trees"]
    assert (len(nodes), state["memory"]) == (5, b"")
    observed_count = sum(sum(node["counts"]) - sum(node["inherited"]) for node in nodes)
    assert observed_count == state["learned"] == result.report().first().total
    assert result.model.describe().first().model_text.count("leaf") == 3


def test_unlabelled_rows_are_scored_without_updating_tree(spark, cases):
    header = Header(VERDICT_HEADER.predictors[:2], VERDICT_HEADER.target)
    df = frame(spark, cases[:150])
    untrained_model = Model.untrained(TREE, df, header, "id")
    assert score(df, untrained_model, True).select(
        PROBABILITY_COLUMNS
    ).distinct().collect() == [(1 / 3,) * 3]
    model = untrained_model.resumed(df, "id")
    unlabelled_df = df.withColumn("verdict", df.site)
    scored_df, unchanged_model = score_and_learn(unlabelled_df, model, "id", True)
    assert_same_rows(
        collect_rows(scored_df), collect_rows(score(unlabelled_df, model, True))
    )
    assert collect_rows(unchanged_model.parts["states"]) == collect_rows(
        model.parts["states"]
    )


def test_recursive_least_squares_matches_ridge_fit_on_preceding_rows(
    spark, cases, tmp_path
):
    # Give the hot site a long run of rows that cannot be used for training.
    cases = [
        row | {"b": None} if 1500 < k < 2000 else row for k, row in enumerate(cases)
    ]
    cases += [row | {"id": 10**6 + row["id"], "site": "new"} for row in cases[:30]]
    header = Header(numeric("a", "b"), Field("level"), ["site"])
    save_model(
        fit(RecursiveLeastSquares(2.5), frame(spark, cases[:900]), header),
        str(tmp_path),
    )
    saved_model = load_model(spark, str(tmp_path))
    scored_df, updated_model = score_and_learn(
        frame(spark, cases[900:]), saved_model, "id", detail="so_far"
    )
    expected, expected_final = [], []
    for site, rows in group_rows(cases, "site").items():
        probe = {"id": -1, "site": site, "a": 1e6, "b": None, "level": None}
        *steps, (num_trained, prediction) = prequential_ridge(
            [*rows, probe], ["a", "b"], "level", 2.5
        )
        expected_final.append(
            {"site": site, "trained": num_trained, "level_predicted": prediction}
        )
        columns = ("id", "learned", "level_predicted")
        expected += [
            dict(zip(columns, (row["id"], *step))) for row, step in zip(rows, steps)
        ]
    expected = [row for row in expected if row["id"] >= cases[900]["id"]]
    actual = collect_rows(scored_df.select("id", "so_far.learned", "level_predicted"))
    assert_same_rows(actual, expected, 1e-5)
    probes_df = score(
        updated_model.groups.selectExpr("site", "trained", "1e6 AS a"), updated_model
    )
    assert_same_rows(
        collect_rows(probes_df.select("site", "trained", "level_predicted")),
        expected_final,
    )


def test_rejects_non_incremental_schemes_and_invalid_inputs(spark, cases):
    df = frame(spark, cases[:20])
    header = Header(numeric("a"), Field("level"))
    with pytest.raises(ModelError, match="incrementally"):
        Model.untrained(LinearRegression(), df, header, "id")
    with pytest.raises(InputError, match="level"):
        Model.untrained(RecursiveLeastSquares(), df.drop("level"), header, "id")
    with pytest.raises(SettingsError, match="domains"):
        fit(
            RecursiveLeastSquares(),
            df,
            Header(VERDICT_HEADER.predictors, header.target),
        )
    with pytest.raises(ModelError, match="incrementally"):
        score_and_learn(df, fit(BisectingKMeans(), df, header), "id")


def make_blobs(seed: int, count: int, centers: list[tuple]) -> list[dict]:
    """Generate points around the given (a, b, shade) centers. Every ninth has a unique shade."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(count):
        a, b, shade = centers[rng.integers(len(centers))]
        a, b = rng.normal([a, b], 0.3) if i % 3 else (a, b)
        shade = shade if i % 9 else f"stray{seed}-{i}"
        rows.append({"id": i, "a": float(a), "b": float(b), "shade": shade})
    return rows


def test_new_blobs_form_new_clusters_with_bounded_state(spark, tmp_path):
    scheme = GrowingClusters(growth=2, max_clusters=8, radius=1.0, counted_values=3)
    header = Header(VERDICT_HEADER.predictors)
    initial_centers = [(0, 0, "red"), (5, 5, "red"), (0, 5, None)]
    first_batch = make_blobs(1, 1200, initial_centers)
    second_batch = make_blobs(
        2, 1900, [*initial_centers, (20, 0, "red"), (0, 0, "blue")]
    )
    save_model(fit(scheme, frame(spark, first_batch), header, "id"), str(tmp_path))
    saved_model = load_model(spark, str(tmp_path))
    assigned_df, final_model = score_and_learn(
        frame(spark, second_batch), saved_model, "id"
    )

    clusters = {
        row["cluster_no"]: row
        for row in collect_rows(scheme.summaries(final_model.parts, header))
    }
    assert len(clusters) <= 8
    assert sum(cluster["size"] for cluster in clusters.values()) == 3100
    total = sum(
        cluster["size"] * dict(cluster["means"])["a"] for cluster in clusters.values()
    )
    assert total == pytest.approx(sum(row["a"] for row in first_batch + second_batch))
    counts = collect_rows(scheme.value_counts(final_model.parts, header))
    assert max(map(len, group_rows(counts, "cluster_no").values())) <= 3
    blue_count = sum(row["n"] for row in counts if row["field_value"] == "blue")
    assert blue_count == sum(row["shade"] == "blue" for row in second_batch)

    initial_cluster_ids = {
        row.cluster_no for row in scheme.summaries(saved_model.parts, header).collect()
    }
    online_assignments = collect_rows(assigned_df.orderBy("id"))
    for rows in (
        collect_rows(score(frame(spark, second_batch), final_model)),
        online_assignments[200:],
    ):
        inliers = [row for row in rows if row["shade"] in ("red", "blue", None)]
        for cluster_id, members in group_rows(inliers, "cluster_predicted").items():
            (scaled_center,) = {
                (round(row["a"] / 5), round(row["b"] / 5), row["shade"])
                for row in members
            }
            assert (cluster_id not in initial_cluster_ids) == (
                scaled_center in [(4, 0, "red"), (0, 0, "blue")]
            )

    modified_batch = second_batch[:300] + [
        row | {"a": -50.0, "shade": "amber"} for row in second_batch[300:400]
    ]
    reassigned_df, _ = score_and_learn(frame(spark, modified_batch), saved_model, "id")
    assert collect_rows(reassigned_df.orderBy("id"))[:300] == online_assignments[:300]


def test_threshold_between_wide_negative_and_zero_bins_is_negative():
    assert -1.0 <= between(np.array([0, 62, -1 << 62]), np.array([0, 62, 0])) < 0
