"""Training job settings, validated on construction before any data is read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from learnframe.errors import SettingsError
from learnframe.model import DEFAULT_MODEL_NAME
from learnframe.registry import build_from_options
from learnframe.schemes import SCHEMES, Filtered, Incremental, Scheme


class Evaluation(StrEnum):
    """Model evaluation mode. Prequential means test-then-train, row by row."""

    NONE = "none"
    SPLIT = "percentage_split"
    CROSS_VALIDATION = "cross_validation"
    SEPARATE_TEST = "separate_test"
    PREQUENTIAL = "prequential"


@dataclass(frozen=True)
class TrainingSettings:
    """Scheme, row selection and evaluation settings for a training job.

    Attributes:
        scheme: A scheme, its name, or a mapping of its name and options.
        evaluation: The evaluation mode. The saved model is always trained on all rows.
        row_key: A unique column that defines the arrival order. Defaults to file order.
        stratum: Train one model per value of this column, instead of the header's keys.
        batch_size: Train one model per batch of this many consecutive rows.
        sample_size: Train each model on a uniform sample of at most this many rows.
        complete_rows: Drop rows with missing values before sampling.
        min_rows: Minimum number of training rows a group needs to get a model.
        per_label: Include per-label rates in the metrics.
        areas: Include the areas under each label's ROC and precision-recall curves.
        resume_from: Directory of a saved model to resume training from.
        model_folder: Output directory for the models, whose names end in ``model_name``.
    """

    scheme: Scheme
    evaluation: Evaluation = Evaluation.NONE
    row_key: str | None = None
    stratum: str | None = None
    batch_size: int | None = None
    sample_size: int | None = None
    complete_rows: bool = False
    min_rows: int = 0
    folds: int = 10
    train_percent: float = 66
    seed: int = 1
    per_label: bool = False
    areas: bool = False
    resume_from: str | None = None
    model_folder: str | None = None
    model_name: str = DEFAULT_MODEL_NAME

    def __post_init__(self) -> None:
        if self.evaluation not in tuple(Evaluation):
            raise SettingsError(f"evaluation must be one of {', '.join(Evaluation)}")
        object.__setattr__(self, "evaluation", Evaluation(self.evaluation))
        object.__setattr__(self, "scheme", SCHEMES.create(self.scheme))
        if errors := [
            message for message, failed in self._problems().items() if failed
        ]:
            raise SettingsError("; ".join(errors))

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> TrainingSettings:
        """Build settings from a mapping. Any ``filters`` are applied before the scheme."""
        options = dict(config)
        if "scheme" not in options:
            raise SettingsError("the settings name no scheme")
        if filters := options.pop("filters", None):
            options["scheme"] = Filtered(options["scheme"], filters)
        return build_from_options(cls, options, "a training job")

    @property
    def holds_rows_out(self) -> bool:
        return self.evaluation in (Evaluation.SPLIT, Evaluation.CROSS_VALIDATION)

    def _problems(self) -> dict[str, bool]:
        is_batched = self.batch_size is not None
        is_sampled = self.sample_size is not None
        has_test_set = self.evaluation is Evaluation.SEPARATE_TEST
        is_prequential = self.evaluation is Evaluation.PREQUENTIAL
        is_incremental = isinstance(self.scheme, Incremental)
        return {
            "the batch size must be at least 1": is_batched and self.batch_size < 1,
            "the sample size must be at least 1": is_sampled and self.sample_size < 1,
            "batches cannot be sampled": is_batched and is_sampled,
            "batches cannot be combined with strata": is_batched
            and self.stratum is not None,
            "batches cannot be evaluated on a separate test input": is_batched
            and has_test_set,
            "there must be at least 2 folds": self.folds < 2,
            "train_percent must lie between 0 and 100": not 0
            < self.train_percent
            < 100,
            f"{self.scheme.name} cannot learn incrementally": is_prequential
            and not is_incremental,
            "a resumed model cannot hold rows out": bool(self.resume_from)
            and self.holds_rows_out,
        }
