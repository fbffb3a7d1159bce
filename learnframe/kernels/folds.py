"""Cross-validation that trains all folds in the same passes over a single copy of the data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np

from learnframe.kernels.base import (
    Features,
    FeatureLayout,
    Learner,
    Parameters,
    Shard,
    State,
)


@dataclass(frozen=True)
class CrossValidationLearner(Learner):
    """Trains the base learner ``each`` once per fold, on the rows of the other folds.

    Column 0 holds the row's fold index. A negative value is instead a negated bitmask of the folds
    that train on the row.
    """

    each: Learner
    folds: int

    @classmethod
    def around(cls, learner: Learner, folds: int) -> CrossValidationLearner:
        return cls(
            FeatureLayout((0, *learner.layout.codes), learner.layout.vector_sizes),
            learner.labels,
            learner,
            folds,
        )

    @property
    def annotates_after(self) -> int | None:
        return self.each.annotates_after and self.each.annotates_after + 1

    @property
    def annotates_every(self) -> int | None:
        return self.each.annotates_every

    @property
    def spells_out_vectors(self) -> bool:
        return self.each.spells_out_vectors

    def sized(self, sizes: Sequence[int]) -> Learner:
        return self.around(self.each.sized(sizes[1:]), self.folds)

    def for_shards(self, state: State) -> State:
        if state.models is None:
            return state
        models = [State(parameters=True)] * self.folds
        for fold, model in self._unfinished(state):
            models[fold] = State(
                **vars(self.each.for_shards(model)) | {"parameters": None}
            )
        return State(**vars(state) | {"models": models})

    def start(self, profile: Parameters) -> State:
        return State(scaling=profile["scaling"], models=None, parameters=None)

    def summarize(self, state: State, shard: Shard) -> np.ndarray:
        if state.models is None:
            return self._moments_per_fold(state, shard)
        summaries = np.zeros(self.folds, dtype=object)
        for fold, model in self._unfinished(state):
            with _exclude_fold(shard, fold) as train_shard:
                summaries[fold] = self.each.summarize(model, train_shard)
        return summaries

    def added(self, summaries: Iterable[np.ndarray]) -> np.ndarray:
        def merge_fold(left: Any, right: Any) -> Any:
            present = [
                summary for summary in (left, right) if not isinstance(summary, int)
            ]
            return (
                self.each.added(present) if len(present) > 1 else next(iter(present), 0)
            )

        merge_folds = np.frompyfunc(merge_fold, 2, 1)
        return reduce(
            lambda a, b: merge_folds(a, b) if a.dtype == object else a + b, summaries
        )

    def divided(self, summary: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        if summary.dtype != object:
            yield 0, summary
            return
        for fold, fold_summary in enumerate(summary):
            for key, part in (
                () if isinstance(fold_summary, int) else self.each.divided(fold_summary)
            ):
                single_fold = np.zeros(self.folds, dtype=object)
                single_fold[fold] = part
                yield key * self.folds + fold, single_fold

    def concluded(self, state: State, total: np.ndarray) -> np.ndarray:
        for fold, fold_total in enumerate(total if state.models else ()):
            if not isinstance(fold_total, int):
                total[fold] = self.each.concluded(state.models[fold], fold_total)
        return total

    def annotate(self, state: State, shard: Shard) -> None:
        for fold, model in self._unfinished(state):
            with _exclude_fold(shard, fold) as train_shard:
                self.each.annotate(model, train_shard)

    def advance(self, state: State, total: np.ndarray) -> None:
        if state.models is None:
            state.models = [
                self.each.start(build_fold_profile(state.scaling, *sums))
                for sums in total
            ]
            return
        for fold, model in self._unfinished(state):
            self.each.advance(model, total[fold])
        if not self._unfinished(state):
            state.parameters = {"folds": [model.parameters for model in state.models]}

    def predict(self, parameters: Parameters, x: Features) -> np.ndarray:
        """Return out-of-fold predictions, scoring each row with the model for its fold."""
        fold_ids, x = _split_fold_column(x)
        predictions = [
            self.each.predict(model, x.where(fold_ids == fold))
            for fold, model in enumerate(parameters["folds"])
        ]
        return np.vstack(predictions)[np.argsort(np.argsort(fold_ids, kind="stable"))]

    def _unfinished(self, state: State) -> list[tuple[int, State]]:
        return [
            (fold, model)
            for fold, model in enumerate(state.models)
            if not model.parameters
        ]

    def _moments_per_fold(self, state: State, shard: Shard) -> np.ndarray:
        """Return counts, sums and sums of squares for each fold's training rows.

        Values are centred on the overall means.
        """
        fold_ids, x = _split_fold_column(shard.x)
        centred = np.column_stack([x.scalars, shard.y]) - _overall_means(state.scaling)
        train_mask = _training_mask(np.arange(self.folds)[:, None], fold_ids).astype(
            float
        )
        is_valid = ~np.isnan(centred)
        centred = np.nan_to_num(centred)
        return np.stack(
            [train_mask @ terms for terms in (is_valid, centred, centred**2)], axis=1
        )


@contextmanager
def _exclude_fold(shard: Shard, fold: int) -> Iterator[Shard]:
    """Yield a temporary shard containing the training rows for ``fold``.

    Annotations that the learner adds are saved on the original shard; the copied rows are not.
    """
    fold_annotations = vars(shard).setdefault("notes", {})
    fold_ids, x = _split_fold_column(shard.x)
    train_mask = _training_mask(fold, fold_ids)
    base_attrs = {
        "x": x.where(train_mask),
        "y": shard.y[train_mask],
        "number": shard.number,
    }
    train_shard = Shard(**base_attrs, **fold_annotations.get(fold, {}))
    yield train_shard
    fold_annotations[fold] = {
        k: v for k, v in vars(train_shard).items() if k not in base_attrs
    }


def _training_mask(fold: np.ndarray | int, fold_ids: np.ndarray) -> np.ndarray:
    return np.where(
        fold_ids < 0, -fold_ids.astype(np.int64) >> fold & 1 == 1, fold_ids != fold
    )


def _split_fold_column(x: Features) -> tuple[np.ndarray, Features]:
    return x.scalars[:, 0], Features(x.scalars[:, 1:], x.vectors)


def _overall_means(scaling: Parameters) -> np.ndarray:
    return np.array(
        [mean or 0.0 for mean in [*scaling["means"][1:], scaling["class_mean"]]]
    )


def build_fold_profile(
    overall_scaling: Parameters,
    counts: np.ndarray,
    sums: np.ndarray,
    sum_sq: np.ndarray,
) -> Parameters:
    shift = sums / np.maximum(counts, 1)
    scatter = np.where(
        np.isclose(sum_sq, shift * sums, rtol=1e-12, atol=0), 0, sum_sq - shift * sums
    )
    *means, class_mean = (_overall_means(overall_scaling) + shift).tolist()
    *sds, class_sd = np.sqrt(scatter / np.maximum(counts - 1, 1)).tolist()
    scaling = {
        "means": means,
        "sds": sds,
        "class_mean": class_mean,
        "class_sd": class_sd,
    }
    return {"rows": counts[-1], "scaling": overall_scaling | scaling}
