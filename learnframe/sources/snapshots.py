"""Versioned snapshots of models and streaming state.

Snapshot content is a nested mapping of plain values, DataFrames and MLlib models. Tables are first
written as Parquet to a new directory, then committed by a JSON manifest that references them.
Readers therefore always see a complete version, and a failed write leaves earlier versions intact.

A version may be a delta (patch): its tables contain only the changed keys and are merged with the
previous version on read. This is transparent to readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from learnframe.errors import SettingsError
from learnframe.functions.sql import quote_identifiers
from learnframe.plans.joins import upsert
from learnframe.plans.lineage import run_concurrently
from learnframe.sources.files import Folder

TABLE_TAG = "$table"
MLLIB_TAG = "$mllib"
BASE_TAG = "$base"
# Maximum number of consecutive deltas before they are compacted into a full snapshot.
MOST_PATCHES = 8


class _PublishedVersion(NamedTuple):
    version: str
    data: str
    depth: int


class SnapshotStore:
    """Single-writer store for the snapshot versions in one folder.

    If ``keep`` is set, the writer deletes a version it published once there are ``keep`` newer
    versions that do not depend on it. Pre-existing versions are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._keep = keep
        self._published: list[_PublishedVersion] = []

    def latest(self) -> dict[str, Any] | None:
        versions = self._folder.names("versions")
        return self._whole(versions[-1]) if versions else None

    def patch(self, content: Mapping[str, Any], keys: Sequence[str]) -> None:
        """Publish a delta, in which tables that have the ``keys`` columns may omit unchanged keys."""
        versions = self._folder.names("versions")
        if keys and versions:
            depth = 1 + _get_chain_depth(
                json.loads(self._folder.read(f"versions/{versions[-1]}"))
            )
            if depth > MOST_PATCHES:
                content = _apply_delta(self._whole(versions[-1]), content, keys)
            else:
                content = {
                    **content,
                    BASE_TAG: {"version": versions[-1], "keys": keys, "depth": depth},
                }
        self.publish(content, keys)

    def publish(
        self, content: Mapping[str, Any], sorted_by: Sequence[str] = ()
    ) -> None:
        """Commit a new version. Files are sorted by ``sorted_by`` to enable data skipping."""
        versions = self._folder.names("versions")
        next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 1
        data_dir = f"data/{uuid.uuid4().hex}"
        manifest_path = f"versions/{next_version:012d}.json"
        pending_writes: list[Callable[[], None]] = []

        def stage_part(part: object) -> dict[str, Any]:
            relative_path = f"{data_dir}/{len(pending_writes)}"
            path = f"{self._folder.path}/{relative_path}"
            if isinstance(part, DataFrame):
                if sorted_by and set(sorted_by) <= set(part.columns):
                    part = part.sortWithinPartitions(*quote_identifiers(sorted_by))
                pending_writes.append(partial(part.write.parquet, path))
                return {TABLE_TAG: relative_path, "schema": part.schema.json()}
            if isinstance(part, PipelineModel):
                pending_writes.append(partial(part.save, path))
                return {MLLIB_TAG: relative_path}
            raise TypeError(f"a {type(part).__name__} cannot be saved")

        manifest = json.dumps(content, default=stage_part, indent=1)
        run_concurrently(self._spark, pending_writes)
        self._folder.create(manifest_path, manifest.encode())
        self._published.append(
            _PublishedVersion(manifest_path, data_dir, _get_chain_depth(content))
        )
        if self._keep and len(self._published) > self._keep:
            self._prune(self._keep + self._published[-self._keep].depth)

    def obsolete(self, keep: int) -> list[str]:
        """List the data and manifest paths that the latest ``keep`` versions do not depend on.

        Nothing is deleted here. Each manifest is listed after its data, so an interrupted cleanup
        that deletes in this order leaves no orphaned files that a later call would miss.
        """
        if keep < 1:
            raise SettingsError("at least one version must be kept")
        versions = self._folder.names("versions")
        if len(versions) <= keep:
            return []
        num_retained = keep + _get_chain_depth(
            json.loads(self._folder.read(f"versions/{versions[-keep]}"))
        )
        relative_paths = []
        for version in versions[:-num_retained]:
            manifest = json.loads(self._folder.read(f"versions/{version}"))
            relative_paths += [
                *sorted(set(_iter_data_folders(manifest))),
                f"versions/{version}",
            ]
        return [f"{self._folder.path}/{path}" for path in relative_paths]

    def _prune(self, num_retained: int) -> None:
        while len(self._published) > num_retained:
            oldest = self._published.pop(0)
            self._folder.discard(oldest.version)
            self._folder.discard(oldest.data)

    def _whole(self, version: str) -> dict[str, Any]:
        content = json.loads(
            self._folder.read(f"versions/{version}"), object_hook=self._open
        )
        base = content.pop(BASE_TAG, None)
        return (
            _apply_delta(self._whole(base["version"]), content, base["keys"])
            if base
            else content
        )

    def _open(self, entry: dict[str, Any]) -> Any:
        if TABLE_TAG in entry:
            schema = StructType.fromJson(json.loads(entry["schema"]))
            return self._spark.read.schema(schema).parquet(
                f"{self._folder.path}/{entry[TABLE_TAG]}"
            )
        if MLLIB_TAG in entry:
            return PipelineModel.load(f"{self._folder.path}/{entry[MLLIB_TAG]}")
        return entry


def _get_chain_depth(content: Mapping[str, Any]) -> int:
    """Return the number of earlier versions that this version depends on."""
    return content[BASE_TAG]["depth"] if BASE_TAG in content else 0


def _iter_data_folders(part: Any) -> Iterator[str]:
    """Yield the data folders referenced by a manifest."""
    if isinstance(part, Mapping) and (
        relative_path := part.get(TABLE_TAG) or part.get(MLLIB_TAG)
    ):
        yield relative_path.rpartition("/")[0]
    elif isinstance(part, Mapping | list):
        for child in part.values() if isinstance(part, Mapping) else part:
            yield from _iter_data_folders(child)


def _apply_delta(base: Any, delta: Any, keys: Sequence[str]) -> Any:
    if isinstance(base, Mapping) and isinstance(delta, Mapping):
        return {
            name: _apply_delta(base.get(name), part, keys)
            for name, part in delta.items()
        }
    are_dataframes = isinstance(base, DataFrame) and isinstance(delta, DataFrame)
    return (
        upsert(base, delta, keys)
        if are_dataframes and set(keys) <= set(delta.columns)
        else delta
    )
