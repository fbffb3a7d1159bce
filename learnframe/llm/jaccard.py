"""Exact Jaccard self-join on word shingles with adaptive prefix filtering (Wang, Li and Feng, 2012).

When shingles are sorted from rarest to most common, two similar sets must share a shingle in their
prefixes. Extending the prefix by k requires k more matches, which leaves fewer candidate pairs to
verify. Each set uses the prefix length with the lowest estimated cost.

Document pairs are never materialized as rows. Duplicates are collapsed into one set, similar sets
are grouped into blocks of bounded size, and two blocks are compared only if their prefixes overlap
enough. Each task emits one row per linked set rather than one per link. This distributes a large
group of near duplicates across many tasks.

When only connected components are needed, such a group is first linked along a tree of its blocks.
The resulting partial components are tracked in the ``clan`` column, and blocks within the same
partial component do not need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from learnframe.errors import SettingsError
from learnframe.functions.sql import columns, let, quote_identifier
from learnframe.llm.components import find_connected_components
from learnframe.llm.corpus import bytes_by_id, deduplicate_by_id
from learnframe.llm.kernels.shingles import (
    ShingleBlock,
    find_similarity_links,
    shingle_sets,
)
from learnframe.llm.recurrence import find_duplicate_keys
from learnframe.llm.workspace import Materializer, stored, workspace
from learnframe.plans.joins import lookup

MAX_PREFIX_MATCHES = 16
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 18
# Groups of similar sets that span more blocks than this are linked along a tree with this fan-out.
CROWD_BLOCKS = 8


def jaccard_components(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle of all its words. Shingles are compared by 64-bit hash.

    Returns one row per document with its id, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``n_links`` (the number of other documents linked to it). If
    ``count_links`` is false, ``n_links`` is omitted and the cost for a group of near duplicates is
    linear rather than quadratic in its size. The components are the same either way.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated. The
    threshold is inclusive. Rows with a null id are dropped, the rest are deduplicated by id, and
    other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise SettingsError("percent must be from 1 to 100, and a shingle needs a word")
    texts = bytes_by_id(docs, id_column, text_column)
    with workspace(docs.sparkSession) as keep:
        sets = keep(_build_shingle_sets(texts, percent, shingle_words))
        classes = keep(_classes(sets))
        find_links = _find_all_links if count_links else _find_spanning_links
        links = find_links(keep(_with_prefixes(classes, percent, keep)), percent, keep)
        class_results = keep(_outcomes(classes, links, percent, keep))
        result = lookup(sets.drop("shared"), class_results, ["class"]).selectExpr(
            f"id AS {quote_identifier(id_column)}",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
        return stored(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    See :func:`jaccard_components` for the similarity definition and edge cases.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    rows = docs.selectExpr(
        f"bigint({quote_identifier(id_column)}) AS id", "struct(*) AS row"
    )
    texts = rows.selectExpr("id", f"row.{quote_identifier(text_column)} AS text")
    components = jaccard_components(
        texts, percent, shingle_words, "id", count_links=False
    )
    duplicates = components.where("id != component_id").selectExpr(
        "id", "true AS is_copy"
    )
    return lookup(rows, duplicates, ["id"]).where("is_copy IS NULL").select("row.*")


def _build_shingle_sets(
    texts: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Compute each document's set size and the shingles it shares with other documents.

    ``shared`` is null if too few are shared to reach the threshold. Documents with the same size
    and shared shingles link to the same documents, so they get the same equivalence ``class``.
    """
    sets = find_duplicate_keys(texts, partial(shingle_sets, shingle_words))
    can_link = f"total > 0 AND 100L * size(found) >= {percent} * total"
    sets = sets.selectExpr(
        "id", "total AS size", f"if({can_link}, sort_array(found), NULL) shared"
    )
    digest = "struct(size, xxhash64(shared) AS high, xxhash64(size, shared) AS low)"
    return sets.selectExpr("*", f"if(shared IS NULL, NULL, {digest}) AS class")


def _classes(sets: DataFrame) -> DataFrame:
    aggregations = {"id": "min(id)", "copies": "count(*)", "shared": "first(shared)"}
    classes = (
        sets.where("class IS NOT NULL").groupBy("class").agg(*columns(aggregations))
    )
    return classes.selectExpr("*", "class.size AS size", "size(shared) AS overlap")


def _with_prefixes(classes: DataFrame, percent: int, keep: Materializer) -> DataFrame:
    """Sort each class's shingles by frequency in other classes and choose its prefix length."""
    exploded = classes.selectExpr("id", "size", "copies", "explode(shared) AS shingle")
    counts = (
        exploded.groupBy("shingle")
        .agg(expr("count(*) - 1 AS others"))
        .where("others > 0")
    )
    with_counts = lookup(exploded, keep(counts), ["shingle"], "inner").repartition("id")
    rarest_first = expr("sort_array(collect_list(struct(others, shingle))) AS ranked")
    sets = with_counts.groupBy("id", "size", "copies").agg(rarest_first)
    # Shingles unique to one class would sort first, so only the rest of the prefix is stored.
    sets = sets.selectExpr("*", f"int((size * {percent} + 99) div 100) AS needed")
    sets = sets.where("size(ranked) >= needed").selectExpr(
        "*", "size(ranked) - needed AS spare"
    )
    sets = sets.selectExpr("*", f"{_optimal_matches_expr()} AS matches")
    # Block on the minimum hash among shingles near the median frequency, which near duplicates
    # usually share.
    near_median = (
        "filter(ranked, s -> s.others BETWEEN middle / 2 AND middle * 2).shingle"
    )
    blocking_key = let(
        "middle", "ranked[size(ranked) div 2].others", f"array_min({near_median})"
    )
    member_fields = "id, size, copies, matches, spare + matches AS prefix, ranked.shingle AS shingles"
    return sets.selectExpr(
        "id",
        f"struct({member_fields}) AS member",
        f"{blocking_key} AS anchor",
        "bigint(NULL) AS clan",
        f"greatest(1 / {BLOCK_SETS}, size(ranked) / {BLOCK_SHINGLES}) AS load",
    )


def _optimal_matches_expr() -> str:
    """Build the SQL expression for the number of required prefix matches that minimizes cost.

    Scanning a prefix costs the total length of its shingles' posting lists. Each candidate accounts
    for at least m postings, which bounds the number of candidates, and verifying one costs the
    set's size.
    """
    postings = "aggregate(slice(ranked, {}, {}), 0D, (total, s) -> total + s.others)"
    cost = f"(base + {postings.format('spare + 1', 'm')}) * (1 + size / m)"
    options = f"transform(sequence(1, least(needed, {MAX_PREFIX_MATCHES})), m -> struct({cost}, m AS m))"
    return let("base", postings.format("1", "spare"), f"array_min({options}).m")


def _find_all_links(sets: DataFrame, percent: int, keep: Materializer) -> DataFrame:
    """Find all links by verifying every pair of blocks that passes the prefix filter."""
    blocks = keep(_build_blocks(_salt_by_key(sets, "anchor", keep)))
    postings = _build_postings(blocks).drop("clan")
    pairs = postings.join(postings.withColumnRenamed("block", "other"), "shingle")
    return _verify_candidates(
        blocks, _build_candidate_pairs(pairs.where("other < block")), percent, keep
    )


def _find_spanning_links(
    sets: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Find enough links to determine the components, skipping pairs within a partial component."""
    skewed_blocks = keep(
        _build_blocks(
            _salt_by_key(sets, "anchor", keep).where(f"pieces > {CROWD_BLOCKS}")
        )
    )
    if skewed_blocks.isEmpty():
        return _find_all_links(sets, percent, keep)
    parent = f"(piece - 1) div {CROWD_BLOCKS} AS piece"
    children = skewed_blocks.where("piece > 0").selectExpr(
        "anchor", parent, "id", "load"
    )
    tree = children.join(
        skewed_blocks.selectExpr("anchor", "piece", "id AS host"), ["anchor", "piece"]
    )
    tree_links = _verify_candidates(
        skewed_blocks, tree.select("host", "id", "load"), percent, keep
    )

    blocks = keep(
        _build_blocks(
            _salt_by_key(
                _group_large_components(sets, tree_links, keep), "anchor", keep
            )
        )
    )
    postings = _build_postings(blocks)
    other_postings = postings.selectExpr(
        "block AS other", "clan AS other_clan", "shingle"
    )
    # Join on the distinct components per shingle first, so no intra-component pair is generated.
    cross_component = postings.join(
        other_postings.drop("other").distinct(), "shingle"
    ).where("other_clan < clan")
    pairs = cross_component.join(other_postings, ["shingle", "other_clan"])
    return tree_links.unionByName(
        _verify_candidates(blocks, _build_candidate_pairs(pairs), percent, keep)
    )


def _group_large_components(
    sets: DataFrame, links: DataFrame, keep: Materializer
) -> DataFrame:
    """Assign a ``clan`` id and a dedicated blocking key to each component larger than one block."""
    components = find_connected_components(links.select("id", "root"), keep)
    membership = sets.join(components, "id", "left")
    membership = membership.selectExpr("id", "load", "coalesce(component, id) AS clan")
    large_components = (
        membership.groupBy("clan").agg(expr("sum(load) AS total")).where("total > 1")
    )
    assignments = keep(
        lookup(membership, keep(large_components), ["clan"], "inner").select(
            "id", "clan"
        )
    )
    assigned_sets = sets.drop("clan").join(assignments, "id", "left")
    return assigned_sets.withColumn("anchor", coalesce("clan", "anchor"))


def _build_blocks(salted_sets: DataFrame) -> DataFrame:
    aggregations = {
        "id": "min(id)",
        "load": "sum(load)",
        "members": "collect_list(member)",
    }
    blocks = salted_sets.groupBy("anchor", "clan", "piece").agg(*columns(aggregations))
    prefixes = "flatten(transform(members, m -> slice(m.shingles, 1, m.prefix)))"
    return blocks.selectExpr(
        "*",
        "array_min(members.matches) AS matches",
        f"array_distinct({prefixes}) AS prefixes",
    )


def _build_postings(blocks: DataFrame) -> DataFrame:
    """Emit one posting per block and prefix shingle, defaulting a null ``clan`` to the block id."""
    return blocks.selectExpr(
        "struct(load, id, matches) AS block",
        "coalesce(clan, id) AS clan",
        "explode(prefixes) AS shingle",
    )


def _build_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the block pairs with enough prefix matches, with the larger block as ``host``.

    ``pairs`` has one row per prefix shingle shared by two blocks.
    """
    pair_columns = columns(
        {"host": "greatest(block, other)", "guest": "least(block, other)"}
    )
    candidates = (
        pairs.groupBy(*pair_columns)
        .count()
        .where("count >= least(host.matches, guest.matches)")
    )
    return candidates.selectExpr(
        "host.id AS host", "guest.id AS id", "guest.load AS load"
    )


def _verify_candidates(
    blocks: DataFrame, visits: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    comparisons = _meetings(blocks, keep(_salt_by_key(keep(visits), "host", keep)))
    return keep(
        comparisons.mapInArrow(
            partial(_link_block_pairs, percent), "id long, root long, links long"
        )
    )


def _meetings(blocks: DataFrame, visits: DataFrame) -> DataFrame:
    """Pair each block's ``members`` with bounded batches of candidate sets in ``guests``.

    A null ``guests`` means that the block is compared with itself.
    """
    members = blocks.select("id", "members")
    candidate_batches = visits.join(members, "id").groupBy("host", "piece")
    candidate_batches = candidate_batches.agg(
        expr("flatten(collect_list(members)) AS guests")
    )
    host_blocks = (
        visits.select("host", "piece")
        .distinct()
        .join(members.toDF("host", "members"), "host")
    )
    cross_comparisons = host_blocks.join(candidate_batches, ["host", "piece"]).select(
        "members", "guests"
    )
    self_comparisons = blocks.where("clan IS NULL AND size(members) > 1").select(
        "members"
    )
    return cross_comparisons.unionByName(self_comparisons, allowMissingColumns=True)


def _salt_by_key(rows: DataFrame, key: str, keep: Materializer) -> DataFrame:
    """Hash each key's rows by id into ``pieces`` buckets, each with a ``load`` of about one."""
    bucket_counts = (
        rows.groupBy(key).agg(expr("ceil(sum(load)) AS pieces")).where("pieces > 1")
    )
    with_counts = lookup(rows, keep(bucket_counts), [key])
    return with_counts.selectExpr(
        "*", "pmod(xxhash64(id), coalesce(pieces, 1)) AS piece"
    )


def _link_block_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        links = []
        for members, candidates in zip(batch["members"], batch["guests"]):
            left_block = ShingleBlock.of(members.values)
            right_block = (
                ShingleBlock.of(candidates.values)
                if candidates.is_valid
                else left_block
            )
            links.append(find_similarity_links(left_block, right_block, percent))
        yield pa.record_batch(
            list(map(np.concatenate, zip(*links))), ["id", "root", "links"]
        )


def _outcomes(
    classes: DataFrame, links: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Return the component and per-document link count of each class that has links."""
    components = find_connected_components(links.select("id", "root"), keep)
    inter_class_links = links.groupBy("id").agg(expr("sum(links) AS outward"))
    intra_class_links = (
        f"if(100L * overlap >= {percent} * (2 * size - overlap), copies - 1, 0)"
    )
    joined = classes.join(inter_class_links, "id", "left").join(
        components, "id", "left"
    )
    return joined.selectExpr(
        "class",
        "coalesce(component, id) AS component",
        f"{intra_class_links} + coalesce(outward, 0) AS links",
    ).where("links > 0")
