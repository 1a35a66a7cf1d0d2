from collections import Counter

import pytest

from areajoin.llm.sharding import (
    ShardTable,
    assign_shards,
    find_moved_rows,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table


def test_allocates_slots_in_proportion_to_shard_weights():
    uniform_counts = Counter(ShardTable.fill(7, 1009).owners)
    assert (
        sorted(uniform_counts) == list(range(7))
        and max(uniform_counts.values()) - min(uniform_counts.values()) <= 1
    )
    weighted_counts = Counter(ShardTable.fill({5: 1, 9: 3}, 1009).owners)
    assert weighted_counts[9] == pytest.approx(0.75 * 1009, abs=2)


def test_removing_shard_reassigns_few_rows_from_other_shards(spark):
    before = ShardTable.fill(20)
    after = ShardTable.fill({shard: 1 for shard in range(20) if shard != 7})
    move_counts = Counter(
        old_shard
        for _, old_shard, _ in collect_rows(
            find_moved_rows(spark.range(20_000), before, after, "id")
        )
    )
    assert (
        move_counts.pop(7) == pytest.approx(1000, rel=0.15)
        and move_counts.total() < 200
    )


def test_assigns_shard_by_slot_regardless_of_non_key_columns(spark):
    shards = ShardTable.fill(5, 101)
    rows = [
        (1, None, "x", "y"),
        (1, "long " * 200_000, "x", "y"),
        (None, "", None, None),
        (None, "", None, None),
    ]
    sharded_df = assign_shards(
        table(spark, rows, "doc_id int, text string, Shard string, `row.id` string"),
        shards,
    )
    assert sharded_df.columns == ["doc_id", "text", "row.id", "slot", "shard"]
    actual = collect_rows(sharded_df)
    assert_same_rows([row[:3] for row in actual], [(*row[:2], row[3]) for row in rows])
    assert all(shard == shards.owners[slot] for *_, slot, shard in actual)
    assert len({(doc_id, slot) for doc_id, _, _, slot, _ in actual}) == 2
    assert collect_rows(assign_shards(spark.range(1, 2), shards, "id"))[0] in {
        (row[0], *row[3:]) for row in actual
    }


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    shards = ShardTable.fill(4, 101)
    docs_df = spark.range(900).selectExpr("IF(id < 300, 0, id) AS doc_id")
    manifest = collect_rows(write_shards(docs_df, shards, str(tmp_path / "full")))
    assert sum(count for *_, count in manifest) == 900 and all(
        f"shard={shard}/" in file for shard, file, _ in manifest
    )
    written_rows = collect_rows(spark.read.parquet(str(tmp_path / "full")))
    assert_same_rows(
        written_rows, collect_rows(assign_shards(docs_df, shards).drop("slot"))
    )
    assert write_shards(docs_df.limit(0), shards, str(tmp_path / "empty")).isEmpty()


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 101), (3, 100), (200, 101), ({1: 0.0}, 101)]
)
def test_rejects_invalid_shard_table_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)
