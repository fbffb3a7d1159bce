"""Jump consistent hashing against its published loop."""

import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from learnframe import SettingsError
from learnframe.llm import assign_shards, assign_slots, jobs, shard_moves
from learnframe.llm.sharding import jump_hash, parquet_row_order
from tests.helpers import group_rows, get_executed_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import by_id, documents, with_conflicting_columns


def test_shards_equal_the_published_loop(spark):
    chance = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(chance.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    counts = [1, 2, 24, 1000, 2**31 - 1]
    table = spark.createDataFrame(pa.table({"k": keys}))
    for key, *shards in table.selectExpr(
        "k", *(jump_hash("k", n) for n in counts)
    ).collect():
        assert shards == [brute_force.jump_hash(key, n) for n in counts]


def test_a_new_shard_takes_its_fair_share_and_nothing_else_moves(spark):
    moves = shard_moves(spark.range(20_000), 9, 10, "id")
    assert "Exchange" not in get_executed_plan(moves)
    moved = collect_rows(moves)
    assert {row["to_shard"] for row in moved} == {9}
    assert all(
        170 < n < 280 for n in Counter(row["from_shard"] for row in moved).values()
    )


def test_keys_of_any_type_and_width(spark):
    rows = spark.range(50).selectExpr(
        "id", "int(id) AS narrow", "string(id % 2) AS name"
    )
    for key in ("id", "narrow", "name"):
        rows = assign_shards(rows, 100, key, f"by_{key}")
    assert rows.where("by_id != by_narrow").isEmpty()
    assert rows.select("name", "by_name").distinct().count() == 2


def test_all_odd_rows_get_gapless_slots(spark):
    rows = (
        [(key, "x") for key in range(400)]
        + [(7, None)] * 300
        + [(None, "y" * 10**6)] * 3
    )
    placed = assign_slots(with_conflicting_columns(documents(spark, rows)), 3)
    found = collect_rows(placed.drop("text"))
    assert len(found) == len(rows)
    assert {(row["row"], row["_slice"], row["a.b"]) for row in found} == {("own",) * 3}
    assert len({(row["doc_id"], row["shard"]) for row in found}) == 401
    for members in group_rows(found, "shard").values():
        members.sort(key=lambda row: row["slot"])
        assert [row["slot"] for row in members] == list(range(len(members)))
        ids = [-1 if row["doc_id"] is None else row["doc_id"] for row in members]
        assert ids == sorted(ids)


def test_slots_can_keep_the_order_of_a_sorted_table(spark, tmp_path):
    rows = spark.range(2000).selectExpr(
        "id % 700 AS doc_id", "xxhash64(id) AS position"
    )
    assert parquet_row_order(rows) is None
    path = str(tmp_path / "sorted")
    rows.repartitionByRange(12, "position").sortWithinPartitions(
        "position"
    ).write.parquet(path)
    table = spark.read.parquet(path)
    placed = collect_rows(
        assign_slots(table, 2, order=parquet_row_order(table)).orderBy("position")
    )
    for members in group_rows(placed, "shard").values():
        assert [row["slot"] for row in members] == list(range(len(members)))


def test_an_empty_table_stays_empty_and_there_must_be_a_shard(spark):
    assert collect_rows(assign_slots(documents(spark, []), 4)) == []
    with pytest.raises(SettingsError):
        assign_shards(documents(spark, []), 0)


def test_job_places_and_measures_every_document(spark, large_tables):
    result = jobs.document_shards(spark, str(large_tables.folder))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    found = by_id(collect_rows(result))
    keys = dict(
        large_tables.frame("documents")
        .selectExpr("doc_id", "xxhash64(doc_id)")
        .collect()
    )
    filled = Counter()
    for doc in large_tables["documents"]:
        data = (doc["text"] or "").encode()
        key = keys[doc["doc_id"]]
        shard = brute_force.jump_hash(key, 24)
        assert found.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "size": len(data) + 8,
            "text_crc32": crc32(data),
            "law": "key",
            "shard": shard,
            "slot": filled[shard],
            "grown_shard": brute_force.jump_hash(key, 25),
        }
        filled[shard] += 1
    assert not found
