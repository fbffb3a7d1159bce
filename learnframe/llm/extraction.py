"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A logistic classifier assigns each block one cost for the content label and one for the boilerplate
label. These are the block's edge capacities to the source and sink of a graph, in which additional
edges connect blocks that are adjacent or close in the DOM tree. The minimum cut is the lowest-cost
labelling of the whole page, so a short line within an article is kept and an isolated sentence
among menus is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from operator import mul

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from learnframe.errors import InputError, SettingsError
from learnframe.functions.sql import quote_identifier
from learnframe.llm.corpus import passthrough_columns
from learnframe.llm.kernels.cuts import min_cut_source_side
from learnframe.llm.kernels.markup import parse_page
from learnframe.llm.kernels.page_blocks import (
    FEATURE_NAMES,
    extract_block_features,
    iter_neighbour_pairs,
)
from learnframe.llm.workspace import workspace
from learnframe.plans.lineage import spread

# Log odds of being content per unit of each feature, fitted on synthetic pages with varied layouts.
DEFAULT_WEIGHTS = {
    "bias": 1.32,
    "length": 0.24,
    "linked_share": -4.08,
    "ends_sentence": -0.26,
    "is_prose": 3.54,
    "is_headline": 1.16,
    "is_notice": -5.47,
    "in_furniture": -11.85,
    "in_named_boilerplate": -9.2,
    "in_named_section": -3.21,
    "in_discussion": -10.24,
    "in_marked_text": -0.42,
    "outside_marked_text": -9.25,
    "in_fullest_element": 3.06,
}
RIDGE = 2e-5
# Capacities are integer multiples of this unit (in nats), so flow arithmetic is exact.
CAPACITY_UNIT = 1e-3


@dataclass(frozen=True)
class BlockLabeller:
    """Block classifier ``weights`` and the penalties for labelling related blocks differently."""

    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    adjacency: float = 0.1
    proximity: float = 0.7

    def __post_init__(self) -> None:
        if (
            set(self.weights) != set(FEATURE_NAMES)
            or min(self.adjacency, self.proximity) < 0
        ):
            raise SettingsError(
                f"give a weight for each of {FEATURE_NAMES}, and no negative cost"
            )

    @classmethod
    def fit(
        cls, pages: DataFrame, html_column: str = "html", text_column: str = "text"
    ) -> BlockLabeller:
        """Fit the weights on pages labelled with their main text, one block per line.

        Pages are neither truncated nor deduplicated. A null page has no blocks, and a null text
        labels the entire page as boilerplate. Other columns are ignored. Raises ``InputError``
        if the input is empty or does not contain both content and boilerplate blocks.
        """
        labelled_pages = pages.selectExpr(
            f"{_sanitize_utf8(html_column)} html", f"{_sanitize_utf8(text_column)} text"
        )
        with workspace(pages.sparkSession) as materialize:
            training_df = materialize(
                spread(labelled_pages).mapInPandas(
                    _build_training_examples, "values array<double>, label int"
                )
            )
            if training_df.select("label").distinct().count() < 2:
                raise InputError(
                    "the pages must have blocks both of content and of boilerplate"
                )
            estimator = LogisticRegression(
                regParam=RIDGE, standardization=False, tol=1e-9
            )
            model = estimator.fit(
                training_df.withColumn("features", array_to_vector("values"))
            )
        weights = dict(zip(FEATURE_NAMES, model.coefficients.toArray().tolist()))
        return cls(weights | {"bias": model.intercept})

    def main_text(self, html: str) -> str:
        """Return the page's blocks that the minimum cut labels as content, one per line."""
        blocks, elements = parse_page(html)
        weights = [self.weights[name] / CAPACITY_UNIT for name in FEATURE_NAMES]
        # Only the difference between a block's two costs, -log p and -log(1 - p), affects the cut.
        log_odds = [
            round(sum(map(mul, weights, features)))
            for features in extract_block_features(blocks, elements)
        ]
        edges = (
            (
                u,
                v,
                round(
                    (self.adjacency * adjacency + self.proximity * proximity)
                    / CAPACITY_UNIT
                ),
            )
            for u, v, adjacency, proximity in iter_neighbour_pairs(blocks)
        )
        content_mask = min_cut_source_side(log_odds, edges)
        return "\n".join(
            block.text for block, is_content in zip(blocks, content_mask) if is_content
        )


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller | None = None,
    html_column: str = "html",
    name: str = "text",
) -> DataFrame:
    """Add each page's main text, without menus, adverts, comments, scripts and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are emitted in page order, one per line. A line break ends a block.

    All rows are preserved, including duplicates. A null or empty page, or one with no main content,
    yields an empty string. There is no limit on page length or nesting depth, and malformed markup
    is parsed on a best-effort basis. A block with equal cost for both labels is treated as
    boilerplate. An existing ``name`` column is replaced, and an empty input yields an empty result.
    """
    labeller = labeller or BlockLabeller()

    @pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(labeller.main_text)

    text_col = main_text(expr(_sanitize_utf8(html_column))).alias(name)
    return spread(pages).select(*passthrough_columns(pages, [name]), text_col)


def _sanitize_utf8(column: str) -> str:
    return f"make_valid_utf8(coalesce({quote_identifier(column)}, ''))"


def _build_training_examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        examples = []
        for html, text in zip(batch["html"], batch["text"]):
            blocks, elements = parse_page(html)
            content_lines = set(text.split("\n"))
            for block, features in zip(
                blocks, extract_block_features(blocks, elements)
            ):
                examples.append(
                    (list(map(float, features)), int(block.text in content_lines))
                )
        yield pd.DataFrame(examples, columns=["values", "label"])
