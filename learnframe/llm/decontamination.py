"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

A window is a run of consecutive document words, starting at any word, with the same length as some
benchmark item. Its 64-bit SimHash is looked up by multi-index hashing (Norouzi, Punjani and Fleet,
2012): fingerprints within Hamming radius r differ by at most r // b bits in at least one of their
b blocks, and the index stores each item under all such block values. Each candidate is then
verified by exact weighted shingle overlap.

Windows containing too few benchmark shingles cannot pass verification against any item, so they
are pruned before fingerprinting. This does not affect the result and keeps clean text cheap to scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, expr

from learnframe.errors import SettingsError
from learnframe.functions.sql import array, columns, literal, quote_identifier
from learnframe.llm.corpus import deduplicate_by_id, texts_by_id
from learnframe.llm.workspace import Materializer, stored, workspace
from learnframe.plans.joins import lookup
from learnframe.plans.lineage import collect_at_most, spread
from learnframe.plans.projections import with_expensive_columns

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_BLOCK_WIDTH = 16
# The counters for the 64 hash bits are packed into 16 longs of four 16-bit lanes each.
LANE_ONES = 0x0001_0001_0001_0001
LANE_BITS = 16
MAJORITY_BIT = 14
STARTS_PER_TILE = 128
# Tables of hashes up to this row count are broadcast; larger ones use a sort-merge join.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document window to a benchmark item.

    A window matches if it contains at least ``percent`` of the full item's shingles by weight.
    Shingles are weighted by inverse item frequency, so a shared instruction alone is not a match.
    An item shorter than one shingle is treated as a single shingle.

    Candidates are windows whose fingerprint differs in at most ``radius`` bits. The default gives
    over 90% recall on copies that barely meet the threshold, regardless of where they were edited.
    More ``blocks`` make the index smaller but less selective. Items over ``longest`` words are
    searched in equal parts, and a window for the full item is aligned with each matching part.
    """

    radius: int = 19
    percent: int = 75
    shingle_words: int = 5
    longest: int = 512
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 <= self.radius < 20 or not 0 < self.percent <= 100:
            raise SettingsError(
                "radius must be from 0 to 19, and percent from 1 to 100"
            )
        if not 2 <= 2 * self.shingle_words <= self.longest <= 1 << MAJORITY_BIT:
            raise SettingsError(
                f"longest must be from two shingles to {1 << MAJORITY_BIT} words"
            )
        if not 64 // MAX_BLOCK_WIDTH <= self.blocks <= 16:
            raise SettingsError(f"blocks must be from {64 // MAX_BLOCK_WIDTH} to 16")

    def shingle_count(self, words: str) -> str:
        return f"greatest({words} - {self.shingle_words - 1}, 1)"

    def shingle_at(self, place: str, length: int | None = None) -> str:
        offsets = range(length or self.shingle_words)
        return f"xxhash64({', '.join(f'get(words, {place} + {offset})' for offset in offsets)})"

    @property
    def shingles(self) -> str:
        positions = f"sequence(0, {self.shingle_count('size(words)')} - 1)"
        return f"transform({positions}, place -> {self.shingle_at('place')})"

    @property
    def block_keys(self) -> str:
        """SQL for one join key per fingerprint block, distinct across window sizes and blocks."""
        return array(
            f"shiftleft(bigint(size) * {self.blocks} + {block}, {MAX_BLOCK_WIDTH})"
            f" | (shiftright(fingerprint, {bits.start}) & {(1 << len(bits)) - 1})"
            for block, bits in enumerate(self._block_bits)
        )

    @property
    def block_flips(self) -> list[list[int]]:
        """XOR masks to look up per block. Any fingerprint within the radius matches at least one."""
        return [
            [
                sum(1 << bit for bit in flipped_bits)
                for num_flips in range(max(0, self.radius - block) // self.blocks + 1)
                for flipped_bits in combinations(range(len(bits)), num_flips)
            ]
            for block, bits in enumerate(self._block_bits)
        ]

    @property
    def _block_bits(self) -> list[range]:
        boundaries = (64 * block // self.blocks for block in range(self.blocks + 1))
        return [range(*bounds) for bounds in pairwise(boundaries)]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the best window for each matching pair of document and benchmark ``(item_id, text)``.

    Words are runs of letters and digits; case and all other characters are ignored. The output has
    the document id, ``item_id``, the window's zero-based ``first_word`` and ``n_words``, its Hamming
    ``distance`` and its ``similarity``. Ties are broken by smaller distance, then earlier window.

    Null and empty texts never match. The same rule applies to items of any length, but a long item
    reports the distance of its matching part. Items with identical words are deduplicated, keeping
    the smallest id. Texts are searched in full regardless of length. Documents with a null id are
    dropped and the rest are deduplicated by id. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    texts = texts_by_id(docs, id_column, text_column)
    with workspace(docs.sparkSession) as materialize:
        spans = materialize(_build_benchmark_spans(benchmark, rule, materialize))
        items = spans.where(f"size <= {rule.longest}")
        size_stats_df = items.groupBy("size").agg(F.min("fewest_hits"), F.count("*"))
        size_stats = collect_at_most(size_stats_df, rule.longest, "item sizes")
        min_hits_by_size = {size: min_hits for size, min_hits, _ in size_stats} or {
            1: 1
        }

        known_shingles = items.selectExpr(
            "explode(flatten(weighted.shingles)) AS shingle"
        ).distinct()
        known_shingles = _with_join_hint(
            known_shingles, sum(size * count for size, _, count in size_stats)
        )
        tiles = materialize(
            _build_candidate_tiles(texts, known_shingles, min_hits_by_size, rule)
        )

        index_row_count = sum(map(len, rule.block_flips)) * sum(
            count for _, _, count in size_stats
        )
        index = _with_join_hint(_index(items, rule), index_row_count)
        candidates = materialize(
            _find_candidate_windows(
                _fingerprint_windows(spread(tiles), min_hits_by_size, rule), index, rule
            )
        )
        matches = _verify_candidates(candidates, tiles, items, rule)
        if not (long_items := spans.where(f"size > {rule.longest}")).isEmpty():
            matches = materialize(
                _best(matches, "id", "first", "item", "whole", "offset", "item_id")
            )
            expanded_matches = _expand_partial_matches(
                matches.where("item != whole"), texts, long_items, rule
            )
            matches = matches.where("item = whole").unionByName(
                expanded_matches, allowMissingColumns=True
            )
        return stored(
            _best(matches, "id", "item_id").withColumnRenamed("id", id_column)
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match.

    Null and empty texts are kept, and identical texts are kept or dropped together. Rows with a
    null id are dropped and the rest are deduplicated by id. All columns are preserved, whatever
    their names. An empty benchmark filters out no text, and an empty input yields an empty result.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    keyed_df = docs.selectExpr(
        f"bigint({quote_identifier(id_column)}) AS id", "struct(*) AS row"
    )
    texts = keyed_df.selectExpr("id", f"row.{quote_identifier(text_column)} AS text")
    match_counts = (
        find_contamination(texts, benchmark, rule, "id").groupBy("id").count()
    )
    return lookup(keyed_df, match_counts, ["id"]).where("count IS NULL").select("row.*")


def _build_benchmark_spans(
    benchmark: DataFrame, rule: MatchRule, keep: Materializer
) -> DataFrame:
    """Return each distinct item and each part of a long item, with shingles grouped by weight.

    For a part, ``whole`` identifies its parent item and ``offset`` is its position in that item.
    Every span has a fingerprint except long items, which are not searched for directly.
    """
    items = benchmark.selectExpr("item_id", f"{_tokenize_expr()} AS words").where(
        "size(words) > 0"
    )
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = keep(items.selectExpr("*", "xxhash64(words) AS whole"))
    explode_shingles = f"explode(array_distinct({rule.shingles})) AS shingle"
    idf_weight = expr(f"ceil(16 * ln(1 + {items.count()} / count(*))) AS weight")
    weights = keep(
        items.selectExpr(explode_shingles).groupBy("shingle").agg(idf_weight)
    )

    start, end = (
        f"int({part} * size(words) div parts)" for part in ("part", "(part + 1)")
    )
    part_fields = (
        f"slice(words, {start} + 1, {end} - {start}) words, xxhash64(whole, part) item"
    )
    parts_expr = f"transform(sequence(0, parts - 1), part -> struct({part_fields}, {start} AS offset))"
    part_counts = items.selectExpr("*", f"ceil(size(words) / {rule.longest}) AS parts")
    spans = items.selectExpr("*", "whole AS item", "0 AS offset").unionByName(
        part_counts.where("parts > 1").selectExpr(
            "item_id", "whole", f"inline({parts_expr})"
        )
    )
    weighted_shingles = lookup(
        spans.selectExpr("item", explode_shingles), weights, ["shingle"]
    )
    shingles_by_weight = weighted_shingles.groupBy("item", "weight").agg(
        collect_list("shingle").alias("shingles")
    )
    agg_exprs = {
        "weighted": "collect_list(struct(weight, shingles))",
        "total": "sum(weight * size(shingles))",
        "heaviest": "max(weight)",
    }
    spans = spans.join(
        shingles_by_weight.groupBy("item").agg(*columns(agg_exprs)), "item"
    )
    indexed_words = f"if(size(words) <= {rule.longest}, words, NULL)"
    bit_counts = f"aggregate({indexed_words}, {_zero_counts_expr()}, (sums, w) -> {_update_counts_expr('sums', 'xxhash64(w)')})"
    spans = spans.selectExpr("*", "size(words) AS size", f"{bit_counts} AS counts")
    return spans.selectExpr(
        *("item", "whole", "offset", "item_id", "size", "weighted", "total"),
        f"if(size < {rule.shingle_words}, transform(words, w -> xxhash64(w)), NULL) AS few_words",
        f"int(ceil({rule.percent} * total / (100 * heaviest))) AS fewest_hits",
        f"{_simhash_expr('counts[{0}]', f'least(size, {rule.longest})')} AS fingerprint",
    )


def _index(items: DataFrame, rule: MatchRule) -> DataFrame:
    blocks = items.selectExpr("*", f"posexplode({rule.block_keys}) AS (block, key)")
    block_variants = blocks.selectExpr(
        "*", f"explode({literal(rule.block_flips)}[block]) AS flip"
    )
    return block_variants.selectExpr(
        "item", "fingerprint AS sought", "key ^ flip AS key"
    )


def _build_candidate_tiles(
    texts: DataFrame,
    known: DataFrame,
    min_hits_by_size: dict[int, int],
    rule: MatchRule,
) -> DataFrame:
    """Return the tiles (bounded text chunks) where a window may have enough ``known`` shingles."""
    overlap = max(min_hits_by_size) - 1
    positions = texts.selectExpr("id", f"{_tokenize_expr()} AS words")
    shingle_lengths = sorted(
        {min(size, rule.shingle_words) for size in min_hits_by_size}
    )
    last_position = f"greatest(size(words) - {shingle_lengths[0]}, 0)"
    positions = positions.selectExpr(
        "*", f"explode(sequence(0, {last_position})) AS place"
    )
    hash_exprs = [rule.shingle_at("place", length) for length in shingle_lengths]
    shingle_expr = (
        f"explode({array(hash_exprs)})" if len(hash_exprs) > 1 else hash_exprs[0]
    )
    shingles = positions.selectExpr("id", "place", f"{shingle_expr} AS shingle")
    min_start = f"greatest(place - {overlap}, 0)"
    max_start = "place"
    covering_tiles = f"sequence({min_start} div {STARTS_PER_TILE}, {max_start} div {STARTS_PER_TILE})"
    hits = shingles.join(known, "shingle").selectExpr(
        "id", "place", f"explode({covering_tiles}) tile"
    )
    tiles = hits.groupBy("id", expr(f"int(tile * {STARTS_PER_TILE}) AS first"))
    tiles = tiles.agg(collect_list("place").alias("hits"))
    tiles = tiles.where(f"size(hits) >= {min(min_hits_by_size.values())}")
    tiles_by_doc = tiles.groupBy("id").agg(
        expr("collect_list(struct(first, hits)) AS tiles")
    )

    tiles = texts.join(tiles_by_doc, "id").selectExpr(
        "id", "tiles", f"{_tokenize_expr()} AS words"
    )
    tile_words = f"slice(words, t.first + 1, least(size(words), {STARTS_PER_TILE + overlap})) AS words"
    tiles = tiles.selectExpr(
        "id", f"inline(transform(tiles, t -> struct(t AS tile, {tile_words})))"
    )
    return tiles.selectExpr(
        "id",
        "tile.*",
        "transform(words, w -> xxhash64(w)) AS hashes",
        f"{rule.shingles} shingles",
    )


def _fingerprint_windows(
    tiles: DataFrame, min_hits_by_size: dict[int, int], rule: MatchRule
) -> DataFrame:
    """Compute the SimHash of each window with enough hits, using prefix sums over its tile."""
    next_counts = _update_counts_expr("element_at(sums, -1)", "h")
    prefix_counts = f"aggregate(hashes, array({_zero_counts_expr()}), (sums, h) -> sums || array({next_counts}))"
    prefix_hits = "transform(sequence(0, size(hashes)), p -> size(filter(hits, hit -> hit < first + p)))"
    tiles = tiles.selectExpr(
        "id", "first", f"{prefix_counts} AS counts", f"{prefix_hits} AS hits"
    )
    size_thresholds = array(
        f"struct({size} AS size, {min_hits} AS fewest)"
        for size, min_hits in min_hits_by_size.items()
    )
    windows = tiles.selectExpr(
        "*", f"explode(sequence(0, {STARTS_PER_TILE - 1})) AS start"
    )
    windows = windows.selectExpr("*", f"inline({size_thresholds})").where(
        f"""start + size < size(hits)
        AND get(hits, start + {rule.shingle_count("size")}) - get(hits, start) >= fewest"""
    )
    boundary_counts = {
        "through": "get(counts, start + size)",
        "before": "get(counts, start)",
    }
    fingerprint = {"fingerprint": _simhash_expr("get(through, {0}) - get(before, {0})")}
    windows = with_expensive_columns(
        with_expensive_columns(windows, boundary_counts), fingerprint
    )
    return windows.select("id", "first", "start", "size", "fingerprint")


def _find_candidate_windows(
    windows: DataFrame, index: DataFrame, rule: MatchRule
) -> DataFrame:
    """Collect the windows within the Hamming radius for each tile and item."""
    probes = windows.selectExpr("*", f"explode({rule.block_keys}) AS key")
    index_hits = probes.join(index, "key").selectExpr(
        "*", "bit_count(fingerprint ^ sought) distance"
    )
    grouped_candidates = index_hits.where(f"distance <= {rule.radius}").groupBy(
        "id", "first", "item"
    )
    return grouped_candidates.agg(
        expr("collect_set(struct(start, distance)) AS windows")
    )


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the candidate windows that satisfy the rule. Skewed items are split across tasks."""
    candidates = candidates.join(tiles.drop("hits"), ["id", "first"])
    windows = lookup(candidates, items, ["item"], "inner").selectExpr(
        "*", "inline(windows)"
    )
    window_shingles = f"""CASE WHEN few_words IS NULL
        THEN slice(shingles, start + 1, {rule.shingle_count("size")})
        WHEN few_words = slice(hashes, start + 1, size) THEN weighted[0].shingles END"""
    return _filter_matching_windows(
        windows.selectExpr("*", "first + start AS first_word"), window_shingles, rule
    )


def _expand_partial_matches(
    parts: DataFrame, texts: DataFrame, long_items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Expand matched parts to full-item windows and keep those that also satisfy the rule."""
    aligned = parts.groupBy(
        "id", expr("whole AS item"), expr("first_word - offset AS start")
    )
    aligned = aligned.agg(F.min("distance").alias("distance"))
    starts = expr("collect_list(struct(start, distance)) AS starts")
    starts_by_doc = aligned.groupBy("id", "item").agg(starts).join(texts, "id")
    clamped_start = "greatest(0, least(s.start, size(words) - size))"
    window = f"""struct({clamped_start} AS first_word, s.distance AS distance,
        slice(shingles, {clamped_start} + 1, {rule.shingle_count("size")}) AS inside)"""
    tokenized_df = with_expensive_columns(
        lookup(starts_by_doc, long_items, ["item"]), {"words": _tokenize_expr()}
    )
    shingled_df = with_expensive_columns(
        tokenized_df.where("size(words) >= size"), {"shingles": rule.shingles}
    )
    explode_windows = f"inline(transform(starts, s -> {window}))"
    return _filter_matching_windows(
        shingled_df.selectExpr("id", *long_items.columns, explode_windows),
        "inside",
        rule,
    )


def _filter_matching_windows(
    windows: DataFrame, window_shingles: str, rule: MatchRule
) -> DataFrame:
    """Keep windows whose weighted shingle overlap meets the threshold, and add ``similarity``."""
    overlap_weight = f"g.weight * size(array_intersect(g.shingles, {window_shingles}))"
    scored_df = windows.selectExpr(
        "*", f"aggregate(weighted, 0L, (n, g) -> n + {overlap_weight}) AS common"
    )
    matches = scored_df.where(f"100 * common >= {rule.percent} * total")
    return matches.selectExpr("*", "size AS n_words", "common / total AS similarity")


def _best(matches: DataFrame, *by: str) -> DataFrame:
    match_struct = "struct(first_word, n_words, distance, similarity)"
    best_match = expr(
        f"min_by({match_struct}, struct(-similarity, distance, first_word, n_words)) AS best"
    )
    return matches.groupBy(*by).agg(best_match).select(*by, "best.*")


def _with_join_hint(table: DataFrame, max_rows: int) -> DataFrame:
    return broadcast(table) if max_rows <= BROADCAST_ROWS else table.hint("merge")


def _tokenize_expr() -> str:
    # Uppercasing normalizes more spellings than lowercasing, such as ß and SS.
    return f"regexp_extract_all(upper(text), {literal(WORD_PATTERN)}, 0)"


def _zero_counts_expr() -> str:
    return f"array_repeat(0L, {LANE_BITS})"


def _update_counts_expr(counts: str, word_hash: str) -> str:
    """Build SQL adding a word hash to the counters. Long k counts bits k, k + 16, k + 32, k + 48."""
    return f"transform({counts}, (n, k) -> n + (shiftright({word_hash}, k) & {LANE_ONES}L))"


def _simhash_expr(counts_template: str, size: str = "size") -> str:
    """Build SQL for the SimHash: the bits set in more than half of the ``size`` word hashes.

    ``counts_template`` is a format string that gives the k-th long of packed counters.
    """
    bias = f"({(1 << MAJORITY_BIT) - 1} - shiftright({size}, 1)) * {LANE_ONES}L"
    majority_bits = (
        f"shiftleft(shiftright({counts_template.format(k)} + {bias}, {MAJORITY_BIT}) & {LANE_ONES}L, {k})"
        for k in range(LANE_BITS)
    )
    return f"({' | '.join(majority_bits)})"
