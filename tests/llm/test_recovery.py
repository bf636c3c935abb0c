"""Results must be recomputed identically after executors lose their cached blocks and shuffle outputs."""

from collections import Counter

import pytest

from stayscore.llm import jobs, packing, quality_rules, sharding, simhash, token_counts
from stayscore.llm.runtime import tokenizer_file
from tests.llm.awkward import documents, generate_prose

OPERATORS = {
    "quality_rules": lambda docs: quality_rules.assess_quality(docs).verdicts.drop(
        "votes"
    ),
    "sharding": lambda docs: sharding.assign_shards(docs, 3),
    "packing": lambda docs: packing.plan_sequences(
        jobs.training_pieces(docs), 4096, node_items=8, fan_in=4
    ),
    "token_counts": lambda docs: token_counts.count_tokens(
        docs, tokenizer_file(jobs.WORD_TOKENIZER), 50
    ),
    "simhash": simhash.simhash_groups,
}


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs. Returns the number of shuffle outputs that were lost."""
    java_context = spark.sparkContext._jsc
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = java_context.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_ids = []
    shuffle_id_iter = tracker.shuffleStatuses().keysIterator()
    while shuffle_id_iter.hasNext():
        shuffle_ids.append(shuffle_id_iter.next())
    n_outputs_before = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    return n_outputs_before - sum(map(tracker.getNumAvailableOutputs, shuffle_ids))


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_executor_loss(spark, name):
    result = OPERATORS[name](
        documents(spark, [(n, generate_prose(n % 20)) for n in range(30)])
    )
    before = Counter(result.collect())
    assert simulate_executor_loss(spark) > 0
    assert Counter(result.collect()) == before and before.total() == 30
