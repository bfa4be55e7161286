"""Test that a hot group holding a third of a synthetic table is never sent to a single task."""

import pytest
from pyspark.sql.functions import lit

from crosstally.llm import simhash
from crosstally.llm.embedding_dedup import find_near_duplicate_vectors
from crosstally.llm.mixing import Level, mix
from crosstally.llm.reply_trees import format_reply_trees
from crosstally.session import configure
from tests import event_log

ROWS, PARTITIONS = 6000, 32
HOT = "id % 3 = 0"

# Use tiny partitions so that this small dataset behaves like a large table.
SCALED_DOWN_CONFIG = {
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def copies_of_one_text(rows):
    docs_df = rows.selectExpr("id AS doc_id", f"if({HOT}, 'same', string(id)) AS text")
    return simhash.near_duplicates(docs_df).filter("component_id = 0").count()


def near_copies_of_one_vector(rows):
    noise_expr = "hash(id, n) / 2e9"
    embedding_expr = (
        f"transform(sequence(1, 32), n -> if({HOT}, 99, 0) + {noise_expr}) AS embedding"
    )
    vectors_df = rows.selectExpr(
        "id AS vec_id", embedding_expr, f"if({HOT}, 0, id % 50) AS label"
    )
    components_df = find_near_duplicate_vectors(
        vectors_df, sample_rows=256, tile_rows=256
    )
    return components_df.filter(f"n_links = {ROWS // 3 - 1}").count()


def one_large_source(rows):
    docs_df = rows.selectExpr(
        "id AS doc_id", "'a' AS text", f"if({HOT}, 0, id % 50 + 1) AS source"
    )
    return mix(docs_df, [Level("source")], bucket_docs=50).filter("source = 0").count()


def replies_to_one_message(rows):
    key_exprs = (
        f"if({HOT}, 0, id) AS conv_id",
        f"if({HOT} AND id > 0, 0, NULL) AS parent_id",
    )
    links_df = rows.selectExpr(*key_exprs, "id AS message_id", "id AS score")
    messages_df = links_df.withColumns({"role": lit("user"), "text": lit("a")})
    best_branch = format_reply_trees(messages_df).filter("conv_id = 0").first()
    return 2 * best_branch.branch_score / 3 + 1


@pytest.mark.parametrize(
    "hot_rows_found",
    [
        copies_of_one_text,
        near_copies_of_one_vector,
        one_large_source,
        replies_to_one_message,
    ],
)
def test_skewed_group_is_fully_processed_across_multiple_tasks(spark, hot_rows_found):
    session = configure(spark.newSession())
    for key, value in SCALED_DOWN_CONFIG.items():
        session.conf.set(key, value)
    with event_log.recorded(spark) as metrics:
        assert hot_rows_found(session.range(0, ROWS, 1, 8)) == ROWS // 3
    skew_per_stage = [
        max(counts) - sum(counts) / PARTITIONS
        for counts in metrics.rows_by_stage.values()
    ]
    assert max(skew_per_stage) < 0.5 * ROWS / 3
