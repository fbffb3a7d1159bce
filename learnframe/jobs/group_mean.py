"""Example of a user-defined scheme."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce

from learnframe.fields import FieldType, Header
from learnframe.functions.sql import quote_identifiers
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import materialize, materialize_per_group
from learnframe.schemes.base import PREDICTION, REGRESSOR, ModelParts, Scheme


@dataclass(frozen=True)
class GroupMean(Scheme):
    """Predict the mean target for each combination of predictors, falling back to the overall mean."""

    name = "group_mean"
    kinds = REGRESSOR
    field_types = frozenset({FieldType.NOMINAL})

    def fit(self, df: DataFrame, header: Header) -> ModelParts:
        target_mean = avg(header.target.column)
        group_means_df = df.groupBy(*quote_identifiers(_grouping_columns(header))).agg(
            target_mean.alias("_alike")
        )
        overall_means_df = df.groupBy(*quote_identifiers(header.keys)).agg(
            target_mean.alias("_overall")
        )
        return {
            "alike": materialize(group_means_df),
            "overall": materialize_per_group(overall_means_df, header.keys),
        }

    def predict(self, parts: ModelParts, df: DataFrame, header: Header) -> DataFrame:
        with_group_mean_df = lookup(df, parts["alike"], _grouping_columns(header))
        with_means_df = lookup(with_group_mean_df, parts["overall"], header.keys)
        return with_means_df.withColumn(PREDICTION, coalesce("_alike", "_overall"))


def _grouping_columns(header: Header) -> list[str]:
    return [*header.keys, *(field.name for field in header.predictors)]
