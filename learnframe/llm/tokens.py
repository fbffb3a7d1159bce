"""Token counting, with totals maintained incrementally from signed deltas."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf

from learnframe.errors import SettingsError
from learnframe.functions.sql import columns, literal, quote_identifier
from learnframe.llm.corpus import passthrough_columns
from learnframe.llm.kernels.arrays import counts_to_offsets
from learnframe.llm.kernels.word_encoding import WordEncoder, splits_before_whitespace
from learnframe.llm.workspace import stored, workspace
from learnframe.plans.lineage import collect_at_most, collect_single_row, spread
from learnframe.plans.projections import with_searchsorted
from learnframe.sources.files import Folder

TOKENIZER_DIR_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 256 << 20
# Pre-tokenization pattern for byte-level BPE vocabularies loaded from rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN overflows the regex stack on very long whitespace runs, so split those off first.
LONG_WHITESPACE_LENGTH = 100_000
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{{LONG_WHITESPACE_LENGTH},}})(?={_WHITESPACE}|\Z)"
)

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
ENTRIES_SCHEMA = f"doc_id long, {TOTALS_SCHEMA}"
# Maximum number of id ranges in the predicate pushed down to the scan of existing entries.
NUM_ID_RANGES = 64


@dataclass(frozen=True)
class Tokenizer:
    """A pretrained vocabulary: ``.tiktoken`` ranks, a ``.json`` tokenizer or a SentencePiece ``.model``.

    The file is read on the driver and its contents are shipped to the executors.
    """

    version: str
    kind: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, version: str | None = None
    ) -> Tokenizer:
        """Load the vocabulary file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_VAR, ""), name)
        if path.suffix not in (".tiktoken", ".json", ".model") or not path.is_file():
            raise SettingsError(f"{path} is not a vocabulary file")
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise SettingsError(f"{path} is too large to send to every executor")
        return cls(version or path.name, path.suffix, path.read_bytes())

    def encoder(self) -> Callable[[str], Sequence[int]]:
        """Return a function that encodes text to token ids, treating special tokens as plain text."""
        if self.kind == ".tiktoken":
            return _build_rank_encoder(self.vocabulary)
        if self.kind == ".model":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            ).encode
        hf_tokenizer = self._from_json()
        return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids

    def batch_encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a batch :meth:`encoder` that maps a UTF-8 binary column to flat ids and offsets."""
        if self.kind == ".json" and splits_before_whitespace(
            hf_tokenizer := self._from_json()
        ):
            return WordEncoder(hf_tokenizer)
        encode = self.encoder()

        def encode_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids = [encode(text.decode()) for text in texts.to_pylist()]
            return np.fromiter(chain(*ids), np.uint32), counts_to_offsets(
                list(map(len, ids))
            )

        return encode_batch

    def _from_json(self):
        import tokenizers

        hf_tokenizer = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        hf_tokenizer.encode_special_tokens = True
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer


def count_tokens(
    docs: DataFrame, tokenizers: Sequence[Tokenizer], text_column: str = "text"
) -> DataFrame:
    """Return one row per input row and tokenizer, adding ``tokenizer`` (version) and ``tokens`` (count).

    Texts are never truncated, and null or empty text has zero tokens. Duplicate rows are preserved,
    existing columns with these two names are replaced, and empty input produces an empty result.
    """
    versions = [tokenizer.version for tokenizer in tokenizers]
    if not versions or len(set(versions)) < len(versions):
        raise SettingsError(
            "give at least one tokenizer, and a version of its own to each"
        )
    broadcast_specs = docs.sparkSession.sparkContext.broadcast(
        [vars(tokenizer) for tokenizer in tokenizers]
    )

    @pandas_udf("array<long>")
    def count_tokens_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoders = []
        for texts in batches:
            encoders = encoders or [
                Tokenizer(**spec).encoder() for spec in broadcast_specs.value
            ]
            decoded = (text.decode(errors="replace") for text in texts)
            yield pd.Series(
                [[len(encode(text)) for encode in encoders] for text in decoded]
            )

    counted = spread(docs).select(
        expr("struct(*) AS row"),
        count_tokens_udf(
            expr(f"binary(coalesce({quote_identifier(text_column)}, ''))")
        ).alias("counts"),
    )
    passthrough = (
        f"row.{name}" for name in passthrough_columns(docs, ["tokenizer", "tokens"])
    )
    per_version = (
        f"inline(arrays_zip({literal(versions)}, counts)) AS (tokenizer, tokens)"
    )
    return counted.selectExpr(*passthrough, per_version)


class TokenLedger:
    """Document and token totals by source, language and tokenizer version, persisted in a folder.

    Each batch is stored as signed entries: retractions of the counts it deletes or updates, plus
    its new counts. Their sums are added to the previous totals, so nothing is ever recomputed.
    Entries and totals are written to new paths and published atomically by a small commit file that
    records the batch id. An interrupted batch therefore has no effect, and a replayed batch is
    skipped. If two writers commit concurrently, the later one fails.

    Entries are sorted by id, and each batch filters on its own id ranges so that Parquet can skip
    the rest: new ids read no entries, and a few updates read only the pages that contain them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if ``batch_id`` is already committed.

        First, each ``doc_id`` in ``deleted`` is removed from the totals of all tokenizers. Then each
        row of ``counts`` (``doc_id``, ``source``, ``lang``, ``tokenizer``, ``tokens``) is upserted
        by document and tokenizer, replacing any previous count, source and language.

        Null sources, languages and versions are valid group keys, and null tokens count as zero.
        Rows with a null id, deletions of unknown documents and other columns are ignored. Rows are
        deduplicated by document and tokenizer, keeping the highest token count and breaking ties by
        the greater source, then language. An empty batch changes nothing but is still committed.
        """
        state, batch_id = self._state(), str(batch_id)
        if batch_id in state["batches"] or self._folder.has(
            _commit_marker_name(batch_id)
        ):
            return False
        existing = self._read(ENTRIES_SCHEMA, state["entries"])
        counts, deleted = (
            existing.limit(0) if df is None else df for df in (counts, deleted)
        )
        with workspace(self._spark) as materialize:
            upserts = materialize(_counts_to_entries(counts))
            deleted_ids = materialize(deleted.selectExpr("bigint(doc_id) AS doc_id"))
            in_range = existing.where(
                _id_range_predicate(upserts.select("doc_id").union(deleted_ids))
            )
            deltas = _sum_entries(
                upserts.unionByName(_build_retractions(in_range, upserts, deleted_ids)),
                "doc_id",
            )
            entries_path = self._write(deltas.orderBy("doc_id"))
        old_totals = self._read(TOTALS_SCHEMA, state["totals"])
        new_totals = _sum_entries(
            old_totals.unionByName(
                self._read(ENTRIES_SCHEMA, [entries_path]).drop("doc_id")
            )
        )
        # A commit records only its own batch id, so write the previous batch's marker first.
        for marker in map(_commit_marker_name, state["batches"]):
            if not self._folder.has(marker):
                self._folder.create(marker, b"")
        self._publish(
            state,
            batches=[batch_id],
            entries=[*state["entries"], entries_path],
            totals=[self._write(new_totals)],
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-empty group as of the latest commit."""
        return self._read(TOTALS_SCHEMA, self._state()["totals"])

    def counts(self) -> DataFrame:
        """Return the current token count for each document and tokenizer."""
        return _sum_entries(
            self._read(ENTRIES_SCHEMA, self._state()["entries"]), "doc_id"
        ).drop("documents")

    def compact(self) -> None:
        """Merge entries so that later batches skip those that cancel out. No files are deleted."""
        state = self._state()
        compacted = _sum_entries(self._read(ENTRIES_SCHEMA, state["entries"]), "doc_id")
        self._publish(state, entries=[self._write(compacted.orderBy("doc_id"))])

    def _state(self) -> dict:
        commits = self._folder.names("commits")
        if not commits:
            return {"number": 0, "batches": [], "entries": [], "totals": []}
        return json.loads(self._folder.read(f"commits/{commits[-1]}"))

    def _publish(self, state: dict, **updates: list[str]) -> None:
        commit_number = state["number"] + 1
        content = json.dumps(state | updates | {"number": commit_number})
        self._folder.create(f"commits/{commit_number:012d}.json", content.encode())

    def _write(self, df: DataFrame) -> str:
        name = f"tables/{uuid.uuid4().hex}"
        stored(df, f"{self._folder.path}/{name}")
        return name

    def _read(self, schema: str, names: list[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder.path}/{n}" for n in names)
        )


def _build_rank_encoder(vocabulary: bytes) -> Callable[[str], list[int]]:
    import tiktoken

    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        tokens = []
        parts = (
            _LONG_WHITESPACE.split(text)
            if len(text) >= LONG_WHITESPACE_LENGTH
            else [text]
        )
        for part, pattern in zip(parts, cycle([SPLIT_PATTERN, r"\s+"])):
            tokens += get_encoding(pattern).encode_ordinary(part)
        return tokens

    return encode


def _commit_marker_name(batch_id: str) -> str:
    """Return the path of a batch's commit marker. The id is hashed so the name is always valid."""
    return (
        f"batches/{hashlib.sha256(batch_id.encode(errors='surrogatepass')).hexdigest()}"
    )


def _id_range_predicate(ids: DataFrame) -> str:
    """Build a SQL predicate covering every ``doc_id`` with tight ranges of similar row counts."""
    percentiles = literal([i / NUM_ID_RANGES for i in range(1, NUM_ID_RANGES + 1)])
    (boundaries,) = collect_single_row(
        ids.selectExpr(f"percentile_approx(doc_id, {percentiles})")
    )
    if boundaries is None:
        return "false"
    boundaries_sql = (
        f"array({', '.join(f'{boundary}L' for boundary in sorted(set(boundaries)))})"
    )
    bucketed = with_searchsorted(
        ids.dropna(), "part", boundaries_sql, "doc_id", NUM_ID_RANGES
    )
    bucket_bounds = bucketed.groupBy("part").agg(F.min("doc_id"), F.max("doc_id"))
    ranges = collect_at_most(bucket_bounds, NUM_ID_RANGES + 1, "ranges of ids")
    return " OR ".join(
        f"(doc_id >= {low}L AND doc_id <= {high}L)" for _, low, high in ranges
    )


def _counts_to_entries(counts: DataFrame) -> DataFrame:
    count_fields = (
        "coalesce(bigint(tokens), 0) tokens, string(source) source, string(lang) lang"
    )
    keyed = counts.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(tokenizer) AS tokenizer",
        f"struct({count_fields}) AS count",
    )
    deduplicated = keyed.groupBy("doc_id", "tokenizer").agg(
        F.max("count").alias("count")
    )
    return deduplicated.selectExpr("doc_id", "tokenizer", "count.*", "1L AS documents")


def _build_retractions(
    existing: DataFrame, upserts: DataFrame, deleted: DataFrame
) -> DataFrame:
    """Return negated copies of the existing entries that a batch deletes or updates."""
    updates = upserts.selectExpr(
        "doc_id", "struct(tokenizer) AS version", "false AS gone"
    )
    deletions = deleted.selectExpr("bigint(doc_id) AS doc_id", "true AS gone")
    changes = updates.unionByName(deletions, allowMissingColumns=True)
    aggregations = {"versions": "collect_list(version)", "gone": "bool_or(gone)"}
    affected = existing.join(
        changes.groupBy("doc_id").agg(*columns(aggregations)), "doc_id"
    )
    outdated = affected.where("gone OR array_contains(versions, struct(tokenizer))")
    return outdated.selectExpr(
        "doc_id", *GROUP_KEYS, "-documents AS documents", "-tokens AS tokens"
    )


def _sum_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    sums = columns({"documents": "sum(documents)", "tokens": "sum(tokens)"})
    return (
        entries.groupBy(*extra_keys, *GROUP_KEYS)
        .agg(*sums)
        .where("documents != 0 OR tokens != 0")
    )
