"""Feed-forward ReLU networks for classification and regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from learnframe.kernels.base import FeatureLayout, Parameters
from learnframe.kernels.network import NetworkLearner
from learnframe.schemes.base import register_scheme
from learnframe.schemes.features import DisplayMetadata
from learnframe.schemes.sharded import ModelFormatter, ResumableShardedScheme


@register_scheme
@dataclass(frozen=True)
class Perceptron(ResumableShardedScheme):
    """Multilayer perceptron whose hidden layer sizes are given by ``hidden``.

    Resuming trains for ``passes`` additional epochs.
    """

    name = "perceptron"
    hidden: Sequence[int] = (32,)
    passes: int = 10
    rate: float = 0.02
    batch_size: int = 128
    seed: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden", tuple(self.hidden))
        self.require_at_least(1, "passes", "batch_size")

    def learner(self, layout: FeatureLayout, num_labels: int) -> NetworkLearner:
        return NetworkLearner(layout, num_labels, **self.options)

    def printer(self) -> ModelFormatter:
        return partial(_format_network, self.hidden)


@register_scheme
@dataclass(frozen=True)
class DeepNetwork(Perceptron):
    """Perceptron that defaults to several hidden layers and the lower learning rate they need."""

    name = "deep_network"
    hidden: Sequence[int] = (32, 32, 16)
    rate: float = 0.005


def _format_network(
    hidden: Sequence[int], wording: DisplayMetadata, parameters: Parameters
) -> str:
    shape = " x ".join(
        map(str, [len(wording.columns(True)), *hidden, len(wording.labels) or 1])
    )
    return f"layers {shape}, trained for {parameters['passes']} passes"
