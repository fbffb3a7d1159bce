"""Data preparation jobs: type inference, validation, encoding and feature preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnframe.fields import Header, infer_fields, nominal
from learnframe.jobs.cases import (
    AMOUNT_FIELD,
    GRADE_FIELD,
    NOTE_FIELD,
    NUMERIC_FIELDS,
    ROW_ID,
    STRATUM,
    resolve_output_dir,
)
from learnframe.operators import profiling, setups
from learnframe.operators.encoding import Encoder
from learnframe.operators.filters import ImputeMissing, MergeInfrequent, RemoveUseless
from learnframe.operators.text import learn_vocabulary, weigh_terms
from learnframe.sources.snapshots import SnapshotStore
from learnframe.sources.tables import read_table, write_rows

NOMINAL_COLUMNS = ("channel", "sku", "ticket", "feed")


def infer_model_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each training column's modelling type and count its present and missing values."""
    return profiling.field_summary(
        read_table(spark, data_dir, "train_rows").drop(ROW_ID)
    )


def discover_nominal_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, indexed distinct values of each nominal field."""
    train_df = read_table(spark, data_dir, "train_rows")
    return profiling.discover_domains(
        train_df, [STRATUM, *NOMINAL_COLUMNS, GRADE_FIELD.name]
    )


def approx_domain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each nominal field's cardinality per stratum, to identify unusable fields."""
    train_df = read_table(spark, data_dir, "train_rows").where(f"{STRATUM} != ''")
    return profiling.estimate_domain_sizes(train_df, NOMINAL_COLUMNS, [STRATUM])


def build_model_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each declared setup's header, with domains declared or inferred from training data."""
    return setups.header_report(
        *_read_tables(spark, data_dir, "field_specs", "train_rows").values()
    )


def validate_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input tables are valid for training or testing each declared setup."""
    inputs = _read_tables(spark, data_dir, "train_rows", "test_rows", "score_rows")
    specs_df = read_table(spark, data_dir, "field_specs")
    return setups.input_report(specs_df, inputs, training=inputs["train_rows"])


def field_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how declared fields map to each scoring input, with counts of rows missing a value."""
    inputs = _read_tables(spark, data_dir, "test_rows", "score_rows")
    return setups.mapping_report(read_table(spark, data_dir, "field_specs"), inputs)


def encode_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the training rows as numeric features.

    The header and domains are saved to ``<output>/encoder`` for scoring.
    """
    train_df = read_table(spark, data_dir, "train_rows")
    encoder = Encoder.learn(train_df, _build_encoding_header(spark, data_dir))
    encoder.save(spark, f"{resolve_output_dir(spark, output)}/encoder")
    return encoder.encode(train_df, keep=[ROW_ID])


def encode_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring requests with the training header, treating incompatible values as missing."""
    header = Header(
        _build_encoding_header(spark, data_dir).without(["seen_at"]).predictors
    )
    encoder = Encoder.learn(read_table(spark, data_dir, "train_rows"), header)
    return encoder.encode(
        read_table(spark, data_dir, "score_rows"), keep=["request_id"]
    )


def remove_useless_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each predictor is kept or dropped as uninformative.

    The training rows are written to ``<output>/cases`` without the dropped columns.
    """
    train_df = read_table(spark, data_dir, "train_rows")
    fields = infer_fields(
        train_df.drop(ROW_ID, AMOUNT_FIELD.name, GRADE_FIELD.name).schema
    )
    header = Header(fields).with_changed([NOTE_FIELD])
    selector = RemoveUseless(count_all=True)
    fitted_state = selector.fit(train_df, header)
    write_rows(
        selector.apply(fitted_state, train_df, header),
        f"{resolve_output_dir(spark, output)}/cases",
    )
    return fitted_state["report"]


def merge_infrequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge values that occur in only one training row, in both the training and test sets."""
    header = Header([nominal(name) for name in ("channel", "sku", "ticket")])
    merger = MergeInfrequent()
    train_df, test_df = (
        header.typed(read_table(spark, data_dir, f"{origin}_rows"), [ROW_ID]).select(
            lit(origin).alias("origin"), "*"
        )
        for origin in ("train", "test")
    )
    return merger.apply(
        merger.fit(train_df, header), train_df.unionByName(test_df), header
    )


def impute_missing_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing test values with training means and modes, saved to ``<output>/imputer``."""
    header = Header([*NUMERIC_FIELDS, nominal("channel"), nominal("sku")])
    imputer = ImputeMissing()
    fitted_state = imputer.fit(
        header.typed(read_table(spark, data_dir, "train_rows")), header
    )
    snapshot = {
        "filter": imputer.to_dict(),
        "header": header.to_dict(),
        "learned": fitted_state,
    }
    SnapshotStore(spark, f"{resolve_output_dir(spark, output)}/imputer").publish(
        snapshot
    )
    test_df = header.typed(read_table(spark, data_dir, "test_rows"), [ROW_ID])
    return imputer.apply(fitted_state, test_df, header)


def text_term_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-note term frequencies for the 1,000 most common terms."""
    vocabulary_df = _build_and_save_vocabulary(spark, data_dir, output)
    terms_df = weigh_terms(
        read_table(spark, data_dir, "train_rows"),
        ROW_ID,
        NOTE_FIELD.name,
        vocabulary_df,
    )
    return terms_df.drop("weight")


def text_tfidf_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return unit-length TF-IDF vectors for the test set notes, using the training vocabulary."""
    vocabulary_df = _build_and_save_vocabulary(spark, data_dir, output)
    test_df = read_table(spark, data_dir, "test_rows")
    terms_df = weigh_terms(
        test_df, ROW_ID, NOTE_FIELD.name, vocabulary_df, "log", idf=True, normalize=True
    )
    return terms_df.select(ROW_ID, "term", "weight")


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def _build_encoding_header(spark: SparkSession, data_dir: str) -> Header:
    header = setups.load_header(read_table(spark, data_dir, "field_specs"), "main")
    return header.without(["ticket", "feed", NOTE_FIELD.name]).keyed_by()


def _build_and_save_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    vocabulary_df = learn_vocabulary(
        read_table(spark, data_dir, "train_rows"), NOTE_FIELD.name, size=1000
    )
    return write_rows(vocabulary_df, f"{resolve_output_dir(spark, output)}/vocabulary")
