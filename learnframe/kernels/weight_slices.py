"""Executor-side tasks for fitting logistic regressions with weights partitioned into slices.

The head slice holds the terms with the highest curvature and uses the same updates as
``NewtonLearner``. Every other slice holds a range of the remaining terms. These are too rare to
interact much, so they use a diagonal Hessian approximation and keep no L-BFGS history.

A slice sends each bundle of shards the weights that its rows reference, and receives their
derivatives in reply. Every reply also carries the bundle's loss and the sum of all slices'
``shares`` of the penalty and the estimated remaining gain. All slices therefore accept or reject a
step consistently, using the same criterion as the unpartitioned learner.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from learnframe.kernels.base import Features, Learner, Parameters, Shard, State
from learnframe.kernels.batches import to_list_array
from learnframe.kernels.folds import CrossValidationLearner, build_fold_profile
from learnframe.kernels.margins import (
    DAMPING,
    LBFGS_HISTORY_SIZE,
    LogisticLearner,
    lbfgs_two_loop,
    build_preconditioner,
)
from learnframe.kernels.records import Records, iter_records, unpacked
from learnframe.kernels.terms import TermMatrix, dense_terms

HEAD_SLICE = -1
HEAD_TERMS = 8192
# A term whose mean square is below this fraction of the ridge is dominated by the penalty.
_SMALL_GAIN_RATIO = 0.05


def weights_per_term(learner: Learner) -> int:
    """Return the weights per term across all labels and folds, or 0 if slicing is unsupported."""
    base_learner, num_models = _unwrap_learner(learner)
    return (
        num_models * base_learner.labels
        if isinstance(base_learner, LogisticLearner)
        else 0
    )


def introduce(learner: Learner, width: int, records: Records) -> Records:
    """Yield each bundle's initial replies, listing the terms it uses. A slice spans ``width`` terms."""
    for first_record, profile, shards in _bundles(records):
        sized_learner = learner.sized(profile["sizes"])
        term_ids, head_terms, moments = [], None, 0
        for shard in shards:
            terms, mean_squares = _mean_squares(sized_learner, shard.x)
            term_ids.append(terms)
            if shard.number == 0:
                head_terms = _select_head_terms(
                    _unwrap_learner(sized_learner)[0], terms, mean_squares
                )
            if isinstance(sized_learner, CrossValidationLearner):
                moments = moments + sized_learner.summarize(
                    sized_learner.start(profile), shard
                )
        yield _encode_reply(
            first_record, HEAD_SLICE, terms=head_terms, profile=profile, moments=moments
        )
        term_ids = np.unique(np.concatenate(term_ids))
        for slice_id, terms in enumerate(
            np.split(term_ids, _cuts(sized_learner, width, term_ids))
        ):
            yield _encode_reply(first_record, slice_id, terms=terms, profile=profile)


def visit(learner: Learner, width: int, records: Records) -> Records:
    """Yield each bundle's loss and derivatives for the weights in its first record's ``messages``."""
    for first_record, profile, shards in _bundles(records):
        sized_learner = learner.sized(profile["sizes"])
        head, *_ = messages = sorted(
            map(pickle.loads, first_record["messages"]), key=itemgetter("slice")
        )
        term_ids = np.unique(np.concatenate([message["terms"] for message in messages]))
        weights = np.zeros((*head["weights"].shape[:2], len(term_ids)))
        for message in messages:
            weights[..., term_ids.searchsorted(message["terms"])] += message["weights"]
        means = _means(sized_learner, head, pd.Index(term_ids), weights, shards)
        losses, derivatives, block = np.hsplit(means, [3, 3 + 2 * weights[0].size])
        derivatives = derivatives.reshape(len(means), 2, *weights.shape[1:])
        payload = {
            "loss": losses[:, 0],
            "shares": sum(message["shares"] for message in messages),
        }
        indices = term_ids.searchsorted(head["terms"])
        yield _encode_reply(
            first_record,
            HEAD_SLICE,
            terms=term_ids[indices],
            slopes=derivatives[..., indices],
            block=block,
            **payload,
        )
        tail_indices = np.delete(np.arange(len(term_ids)), indices)
        payload["block"] = block[:, :0]
        for slice_id, indices in enumerate(
            np.split(tail_indices, _cuts(sized_learner, width, term_ids[tail_indices]))
        ):
            yield _encode_reply(
                first_record,
                slice_id,
                terms=term_ids[indices],
                slopes=derivatives[..., indices],
                **payload,
            )


def step(learner: Learner, records: Records) -> Records:
    """Initialize or update each slice's ``state`` from its replies.

    Yields the new state and a message for each bundle, or the slice's result once it has finished.
    """
    for (group, slice_id), slice_records in groupby(
        records, itemgetter("group", "slice")
    ):
        first_record = next(slice_records)
        key = {"group": group, "slice": slice_id}
        if first_record["state"]:
            state = pickle.loads(first_record["state"])
            bundle_terms = _advance_searches(
                _unwrap_learner(learner)[0], state, _decode_replies(slice_records)
            )
        else:
            state, bundle_terms = _init_slice(
                learner,
                slice_id,
                list(_decode_replies(chain([first_record], slice_records))),
            )
        converged = [search.converged for search in state.searches]
        if all(converged) or state.passes >= _unwrap_learner(learner)[0].max_passes:
            yield key | _build_slice_result(learner, state)
            continue
        yield key | {"state": pickle.dumps(state)}
        weights = np.array([search.point + search.step for search in state.searches])
        penalties = (state.ridges * weights**2).sum(axis=(1, 2))
        partial_sums = np.column_stack(
            [penalties, [search.gain for search in state.searches]]
        )
        payload = {
            "slice": slice_id,
            "shares": partial_sums,
            "done": converged,
            "profiles": state.profiles,
        }
        for bundle, terms in enumerate(bundle_terms):
            bundle_payload = {
                "terms": terms,
                "weights": weights[..., state.terms.searchsorted(terms)],
            }
            yield key | {
                "bundle": bundle,
                "message": pickle.dumps(payload | bundle_payload),
            }


def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each slice's ``result`` into one row per term."""
    for record in iter_records(batches):
        result = pickle.loads(record["result"])
        groups = pa.repeat(record["group"], len(result["term"]))
        yield pa.record_batch(
            {"group": groups} | result | {"weights": to_list_array(result["weights"])}
        )


def with_named_weights(parameters: Parameters, weight_table: pa.Table) -> Parameters:
    """Append the table's weights and term IDs (``named``) to the head's parameters, in place."""
    models = parameters.get("folds", [parameters])
    if "named" in models[0]:
        shape = len(weight_table), len(models), len(models[0]["weights"])
        weights = pc.list_flatten(weight_table["weights"]).to_numpy().reshape(shape)
        term_ids = np.append(models[0]["named"], weight_table["term"].to_numpy())
        for model, model_weights in zip(models, weights.transpose(1, 2, 0)):
            model |= {
                "named": term_ids,
                "weights": np.hstack([model["weights"], model_weights]),
            }
    return parameters


def assemble_parameters(parameters: Parameters, weight_table: pa.Table) -> str:
    """Combine all of a group's weight rows into the JSON that an unpartitioned fit would store."""
    for model in with_named_weights(parameters, weight_table).get(
        "folds", [parameters]
    ):
        if (term_ids := model.pop("named", None)) is not None:
            weights = np.zeros((len(model["weights"]), term_ids.max() + 1))
            weights[:, term_ids] = model["weights"]
            model["weights"] = weights.tolist()
    return json.dumps(parameters)


def _unwrap_learner(learner: Learner) -> tuple[Learner, int]:
    return (
        (learner.each, learner.folds)
        if isinstance(learner, CrossValidationLearner)
        else (learner, 1)
    )


def _bundles(records: Records) -> Iterator[tuple[dict, Parameters, Iterator[Shard]]]:
    for _, bundle_records in groupby(records, itemgetter("group", "bundle")):
        first_record = next(bundle_records)
        shards = (
            unpacked(record["shard"])
            for record in chain([first_record], bundle_records)
        )
        yield first_record, json.loads(first_record["profile"]), shards


def _encode_reply(first_record: dict, number: int, **payload) -> dict:
    key = {
        "group": first_record["group"],
        "slice": number,
        "bundle": first_record["bundle"],
    }
    return key | {"message": pickle.dumps(payload)}


def _decode_replies(records: Records) -> Iterator[dict]:
    return (pickle.loads(record["message"]) for record in records)


def _cuts(learner: Learner, width: int, term_ids: np.ndarray) -> np.ndarray:
    return term_ids.searchsorted(
        np.arange(width, 1 + learner.layout.design_width, width)
    )


def _mean_squares(learner: Learner, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms used by these rows and their mean squares (1 for numeric features)."""
    layout = _unwrap_learner(learner)[0].layout
    scalars = np.where(
        layout.codes, x.scalars[:, x.scalars.shape[1] - len(layout.codes) :], 1
    )
    term_matrix = TermMatrix.of(
        layout, Features(scalars, x.vectors), {"means": 0, "sds": 1}
    )
    term_ids = np.union1d(term_matrix.dense_terms, term_matrix.terms)
    row_weights = np.full((len(x), 1), 1 / max(len(x), 1))
    return term_ids, term_matrix.among(pd.Index(term_ids)).totals(row_weights, 2)[0]


def _select_head_terms(
    base_learner: LogisticLearner, term_ids: np.ndarray, mean_squares: np.ndarray
) -> np.ndarray:
    """Select the head terms from one random shard. This affects the pass count, not the optimum."""
    top_indices = np.argsort(-mean_squares, kind="stable")[:HEAD_TERMS]
    frequent_terms = term_ids[
        top_indices[mean_squares[top_indices] > _SMALL_GAIN_RATIO * base_learner.ridge]
    ]
    numeric_terms = (
        1
        + base_learner.layout.design_starts[
            np.flatnonzero(np.equal(base_learner.layout.codes, 0))
        ]
    )
    return np.unique(
        np.concatenate(
            [dense_terms(base_learner.layout), numeric_terms, frequent_terms]
        )
    )


def _means(
    learner: Learner,
    head: dict,
    term_ids: pd.Index,
    weights: np.ndarray,
    shards: Iterator[Shard],
) -> np.ndarray:
    """Return a bundle's contribution to each model's per-row mean summary (0 once converged)."""
    models = [
        State(
            **profile,
            named=term_ids,
            searches=[State(weights=model_weights, smoothing=0)],
            parameters=converged,
        )
        for profile, model_weights, converged in zip(
            head["profiles"], weights, head["done"]
        )
    ]
    has_folds = isinstance(learner, CrossValidationLearner)
    state = State(models=models) if has_folds else models[0]
    total = learner.added(learner.summarize(state, shard) for shard in shards)
    means = (
        model_total / model.rows
        for model_total, model in zip(total if has_folds else [total], models)
    )
    return np.vstack(np.broadcast_arrays(*means))


def _init_slice(
    learner: Learner, number: int, replies: list[dict]
) -> tuple[State, list[np.ndarray]]:
    """Return a slice's initial state and the terms that each bundle requests from it."""
    profile = replies[0]["profile"]
    bundle_terms = [reply["terms"] for reply in replies]
    base_learner, num_models = _unwrap_learner(learner.sized(profile["sizes"]))
    state = State(
        sizes=profile["sizes"], passes=0, profiles=None, dense=np.zeros(0, int)
    )
    if number == HEAD_SLICE:
        bundle_terms = [bundle_terms[0]] * len(replies)
        state.dense = bundle_terms[0].searchsorted(dense_terms(base_learner.layout))
        state.profiles = [profile]
        if isinstance(learner, CrossValidationLearner):
            moments = sum(reply["moments"] for reply in replies)
            state.profiles = [
                build_fold_profile(profile["scaling"], *sums) for sums in moments
            ]
    state.terms = np.unique(np.concatenate(bundle_terms))
    state.ridges = base_learner.ridge * (state.terms > 0)
    zero_weights = np.zeros((base_learner.labels, len(state.terms)))
    search_defaults = {
        "lowest": math.inf,
        "gain": math.inf,
        "trust": 1.0,
        "trail": [],
        "converged": False,
    }
    state.searches = [
        State(point=zero_weights, step=zero_weights, **search_defaults)
        for _ in range(num_models)
    ]
    return state, bundle_terms


def _advance_searches(
    base_learner: LogisticLearner, state: State, replies: Iterator[dict]
) -> list[np.ndarray]:
    """Accept or backtrack each trial step, and return the terms that each bundle requests.

    The remaining gain at an accepted point is only known one pass later.
    """
    derivatives = np.zeros(
        (len(state.searches), 2, base_learner.labels, len(state.terms))
    )
    bundle_terms, losses, blocks = [], 0, 0
    for reply in replies:
        bundle_terms.append(reply["terms"])
        derivatives[..., state.terms.searchsorted(reply["terms"])] += reply["slopes"]
        losses = losses + reply["loss"]
        blocks = blocks + reply["block"]
        totals = reply["shares"]
    for model_idx, search in enumerate(state.searches):
        if search.converged:
            continue
        objective = losses[model_idx] + totals[model_idx, 0]
        gain = totals[model_idx, 1]
        search.converged = bool(
            gain <= base_learner.tolerance * search.lowest + DAMPING < math.inf
        )
        if objective > search.lowest:
            search.step, search.trust = 0.3 * search.step, search.trust / 2
        else:
            search.point, search.lowest = search.point + search.step, objective
            _set_search_step(
                base_learner, state, search, *derivatives[model_idx], blocks[model_idx]
            )
    state.passes += 1
    return bundle_terms


def _set_search_step(
    base_learner: LogisticLearner,
    state: State,
    search: State,
    loss_gradient: np.ndarray,
    hessian_diagonal: np.ndarray,
    hessian_block: np.ndarray,
) -> None:
    point = search.point
    ridges = np.tile(state.ridges, base_learner.labels)
    gradient = loss_gradient.ravel() + 2 * ridges * point.ravel()
    dense_indices = np.arange(point.size).reshape(point.shape)[:, state.dense].ravel()
    solve = build_preconditioner(
        hessian_diagonal.ravel(), hessian_block, dense_indices, ridges
    )
    if state.profiles:
        search.trail = [*search.trail[-LBFGS_HISTORY_SIZE:], (point.ravel(), gradient)]
        ascent_direction = lbfgs_two_loop(solve, gradient, search.trail)
        search.trust = 1.0
    else:
        ascent_direction = solve(gradient)
        search.trust = min(1.0, 1.1 * search.trust)
    search.gain = (
        gradient @ gradient / (4 * base_learner.ridge)
        if base_learner.ridge
        else gradient @ ascent_direction / 2
    )
    search.step = -search.trust * ascent_direction.reshape(point.shape)


def _build_slice_result(learner: Learner, state: State) -> dict:
    """Return the ``parameters`` for the head slice, or the ``result`` for any other slice."""
    if state.profiles:
        shared_fields = {"passes": state.passes, "named": state.terms.tolist()}
        models = [
            {
                "converged": search.converged,
                "weights": search.point.tolist(),
                "scaling": profile["scaling"],
            }
            | shared_fields
            for search, profile in zip(state.searches, state.profiles)
        ]
        parameters = (
            {"folds": models}
            if isinstance(learner, CrossValidationLearner)
            else models[0]
        )
        return {"parameters": json.dumps(parameters | {"sizes": state.sizes})}
    starts = 1 + _unwrap_learner(learner.sized(state.sizes))[0].layout.design_starts
    weights = np.vstack([search.point for search in state.searches]).T
    # Head terms receive no gradients in this slice, so their weights are still zero.
    is_nonzero = weights.any(axis=1)
    terms = state.terms[is_nonzero]
    fields = starts.searchsorted(terms, "right") - 1
    locations = {
        "field": fields + isinstance(learner, CrossValidationLearner),
        "place": terms - starts[fields],
    }
    return {
        "result": pickle.dumps(
            locations | {"term": terms, "weights": weights[is_nonzero]}
        )
    }
