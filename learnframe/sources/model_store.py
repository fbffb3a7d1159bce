"""Save and load models as versioned folders or serialized bytes.

A folder holds the versions of one model or model family. Family members are stored as table rows,
so their names are never used in paths and may contain any character.
"""

from __future__ import annotations

import base64
import gzip
import json
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import StructType

from learnframe.errors import ModelError
from learnframe.fields import Header
from learnframe.functions.sql import LOSSLESS_JSON_OPTIONS, to_lossless_json
from learnframe.model import Model
from learnframe.plans.joins import measure_size_bytes
from learnframe.plans.lineage import new_temp_path
from learnframe.schemes import SCHEMES
from learnframe.sources.files import Folder
from learnframe.sources.snapshots import MLLIB_TAG, TABLE_TAG, SnapshotStore

MAX_PACKED_PART_BYTES = 64 * 2**20


def save_model(model: Model, folder: str) -> None:
    """Save the model as a new version, creating the folder if it does not exist."""
    SnapshotStore(model.groups.sparkSession, folder).publish(
        {"model": model_to_content(model)}
    )


def load_model(spark: SparkSession, folder: str, name: str | None = None) -> Model:
    """Load the latest version of a model family, or only the member called ``name`` if given."""
    content = SnapshotStore(spark, folder).latest()
    if not content or not content.get("model"):
        raise ModelError(f"{folder} holds no model")
    model = model_from_content(content["model"])
    return model if name is None else model.only(name)


def load_models(spark: SparkSession, folder: str) -> dict[str, Model]:
    """Load the models saved in the subfolders of ``folder``, keyed by subfolder name."""
    parent = Folder(spark, folder)
    names = [name for name in parent.names("") if parent.has(f"{name}/versions")]
    return {name: load_model(spark, f"{parent.path}/{name}") for name in names}


def update_saved_model(
    rows: DataFrame, folder: str, update_name: str, row_key: str | None = None
) -> Model:
    """Incrementally train a saved model on new rows. Idempotent for a given ``update_name``."""
    model = load_model(rows.sparkSession, folder)
    if update_name in model.updates:
        return model
    save_model(
        replace(model.resumed(rows, row_key), updates=(*model.updates, update_name)),
        folder,
    )
    return load_model(rows.sparkSession, folder)


def serialize_model(model: Model) -> bytes:
    """Serialize the model to self-contained, gzip-compressed JSON. Oversized models are rejected."""
    spark = model.groups.sparkSession

    def encode_part(part: DataFrame | PipelineModel) -> dict[str, Any]:
        if isinstance(part, DataFrame):
            _check_part_size(measure_size_bytes(part))
            rows = sorted(
                row[0] for row in part.select(to_lossless_json("struct(*)")).collect()
            )
            return {TABLE_TAG: rows, "schema": part.schema.json()}
        folder = Folder(spark, new_temp_path(spark, "packing"))
        part.save(folder.path)
        file_sizes = folder.sizes()
        _check_part_size(sum(file_sizes.values()))
        return {
            MLLIB_TAG: {
                name: base64.b64encode(folder.read(name)).decode()
                for name in file_sizes
            }
        }

    return gzip.compress(
        json.dumps(model_to_content(model), default=encode_part).encode(), mtime=0
    )


def deserialize_model(spark: SparkSession, packed: bytes) -> Model:
    """Deserialize a model from the output of :func:`serialize_model`."""

    def decode_part(entry: dict[str, Any]) -> Any:
        if TABLE_TAG in entry:
            schema = StructType.fromJson(json.loads(entry["schema"]))
            json_df = spark.createDataFrame(
                pa.table({"line": pa.array(entry[TABLE_TAG], pa.string())})
            )
            return json_df.select(
                from_json("line", schema, LOSSLESS_JSON_OPTIONS).alias("row")
            ).select("row.*")
        if MLLIB_TAG in entry:
            folder = Folder(spark, new_temp_path(spark, "unpacking"))
            for name, content in entry[MLLIB_TAG].items():
                if ".." in name.split("/"):
                    raise ModelError(
                        f"the packed model names the outside path {name!r}"
                    )
                folder.create(name, base64.b64decode(content))
            return PipelineModel.load(folder.path)
        return entry

    return model_from_content(
        json.loads(gzip.decompress(packed), object_hook=decode_part)
    )


def model_to_content(model: Model) -> dict[str, Any]:
    """Convert the model to a mapping that ``SnapshotStore`` can persist."""
    return vars(model) | {
        "scheme": model.scheme.to_dict(),
        "header": model.header.to_dict(),
    }


def model_from_content(content: Mapping[str, Any]) -> Model:
    parsed_fields = {
        "scheme": SCHEMES.create(content["scheme"]),
        "header": Header.from_dict(content["header"]),
        "ignored_fields": tuple(content["ignored_fields"]),
        "updates": tuple(content["updates"]),
    }
    return Model(**{**content, **parsed_fields})


def _check_part_size(size: int) -> None:
    if size > MAX_PACKED_PART_BYTES:
        raise ModelError(
            f"a model part of {size} bytes is too large to pack; save it to a folder"
        )
