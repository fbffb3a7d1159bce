"""Train, evaluate, score and forecast on Spark DataFrames, for one model or for millions."""

import sys

from pyspark import cloudpickle

from learnframe.errors import InputError, LearnframeError, ModelError, SettingsError
from learnframe.fields import Field, FieldType, Header, infer_fields, nominal, numeric
from learnframe.model import Model, fit
from learnframe.operators.evaluation import evaluate_predictions
from learnframe.operators.scoring import (
    evaluate_model,
    score,
    score_and_learn,
    score_by_name,
)
from learnframe.operators.settings import Evaluation, TrainingSettings
from learnframe.operators.training import compare, train
from learnframe.schemes import register_scheme
from learnframe.sources.model_store import (
    load_model,
    load_models,
    save_model,
    update_saved_model,
)

# Pickle by value so the few functions that run in Python workers are serialized with the job.
# Executors then need only numpy, pandas and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Evaluation",
    "Field",
    "FieldType",
    "Header",
    "InputError",
    "LearnframeError",
    "Model",
    "ModelError",
    "SettingsError",
    "TrainingSettings",
    "compare",
    "evaluate_model",
    "evaluate_predictions",
    "fit",
    "infer_fields",
    "load_model",
    "load_models",
    "nominal",
    "numeric",
    "register_scheme",
    "save_model",
    "score",
    "score_and_learn",
    "score_by_name",
    "train",
    "update_saved_model",
]
