"""Tests for the conversation trie against a reference implementation. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from furlong.llm import count_min, jobs, prefix_trie
from furlong.llm.digests import id_list_digests
from furlong.operators.groups import GROUP_LIMIT_SETTING
from tests.llm import corpus, tries

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "key check depth last count place hash copy tie earlier owner n_chars".split()
)


def generate_conversations(rng: random.Random, with_ties: bool) -> list[tuple]:
    messages = [
        ("user", "안녕 😀"),
        ("user", "b"),
        ("bot", "b"),
        ("us", "erb"),
        (None, None),
        ("", ""),
    ]
    rows = [(None, 0, "user", "b"), (2**62, 0, "user", "long " * 50_000)]
    for conv_id in rng.sample(range(-9_000, 9_000), 90):
        for turn in range(rng.choice([1, 2, 3, 4, 9])):
            position = (
                rng.choice([turn, turn, turn, 1, None]) if with_ties else 3 * turn - 4
            )
            rows.append(
                (conv_id, position, *rng.choices(messages, [9, 3, 2, 1, 1, 1])[0])
            )
    for conv_id in (9_001, 9_002):
        rows += [
            (conv_id, turn, "user", str(turn % (conv_id - 8_940))) for turn in range(90)
        ]
    return rows + (rows[5:50:4] + rows[-1:] * 30 if with_ties else [])


@pytest.mark.parametrize(
    ("tied", "group_limit", "sketch_bytes"), [(False, 1_000, 2**20), (True, 20, 70)]
)
def test_nodes_match_reference_implementation(
    spark, configure, many_partitions, tied, group_limit, sketch_bytes
):
    configure({GROUP_LIMIT_SETTING: group_limit})
    rows = generate_conversations(random.Random(41), tied)
    turns = corpus.table(spark, rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )
    empty_conv_ids = [-9_999, 9_999] if tied else [9_999]
    conversations = corpus.table(
        spark, zip([*empty_conv_ids, *empty_conv_ids, 9_001, None]), "conv_id long"
    )
    result_df = jobs.trie_report(
        prefix_trie.prefix_trie(turns, conversations, sketch_bytes)
    )
    expected = tries.reference_trie_report(
        tries.build_conversation_paths(rows) | dict.fromkeys(empty_conv_ids, ())
    )
    assert sorted(result_df.collect()) == expected


def test_unique_suffixes_are_pruned_before_grouping(spark, monkeypatch):
    grouped_counts = []
    original_members = prefix_trie._members

    def members_spy(prefixes):
        grouped_counts.append(prefixes.filter("depth > 0").count())
        return original_members(prefixes)

    monkeypatch.setattr(prefix_trie, "_members", members_spy)
    turns = spark.range(20_000).selectExpr(
        "id div 20 AS conv_id",
        "id % 20 AS turn",
        "'user' AS role",
        "sign(turn) * id AS text",
    )
    assert prefix_trie.prefix_trie(turns).nodes.count() == 19_002
    assert 1_000 <= grouped_counts[0] < 1_040


def test_empty_input_returns_no_nodes(spark):
    assert (
        jobs.trie_report(
            prefix_trie.prefix_trie(corpus.table(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_count_min_sketch_finds_all_duplicates_across_partitions_and_batches(
    spark, small_batches
):
    keys = spark.range(30_000, numPartitions=4).selectExpr("id % 29000 AS key")
    flagged = keys.filter(count_min.build_duplicate_key_filter(keys)(F.col("key")))
    assert flagged.filter("key < 1000").count() == 2_000
    assert flagged.count() < 2_600


def test_id_list_is_hashed_in_numeric_order_across_chunks(spark, small_batches):
    rows = spark.range(-300_000, 300_000, 97).selectExpr(
        "id", "int(id = -300000) AS list"
    )
    remaining_ids = ",".join(map(str, range(-300_000 + 97, 300_000, 97)))
    assert dict(id_list_digests(rows, ["list"], "id", "digest").collect()) == {
        0: sha256(remaining_ids.encode()).hexdigest(),
        1: sha256(b"-300000").hexdigest(),
    }
