from collections import Counter

import pytest
from pyspark.sql.functions import substring

from stayscore.llm import removal
from stayscore.llm.corpus import text_hash
from stayscore.session import create_small_df
from tests.llm.awkward import COLLIDING_COLUMNS, collect_multiset, documents
from tests.support import physical_plan

JOIN_STRATEGIES = {removal.MAX_BROADCAST: "BroadcastHashJoin", 0: "ShuffledHashJoin"}


def verdicts(docs):
    """Return each document's ID, text hash and group, using the first character of its text as the group key."""
    return docs.select(
        "doc_id", text_hash().alias("text_hash"), substring("text", 1, 1).alias("group")
    )


@pytest.mark.parametrize("max_broadcast", JOIN_STRATEGIES)
def test_removes_rejected_documents_without_sorting(spark, max_broadcast):
    valid = [(1, "a"), (1, "a"), (None, "b"), (3, None)]
    rejected = [(1, "c"), (None, "d"), (None, None), (2, "a"), (2, "a")]
    filtered_df = removal.remove_rejected(
        documents(spark, valid + rejected),
        verdicts(documents(spark, rejected)),
        max_broadcast,
    )
    plan = physical_plan(filtered_df)
    assert JOIN_STRATEGIES[max_broadcast] in plan and ") Sort" not in plan
    assert collect_multiset(filtered_df, "*") == Counter(
        (*row, *COLLIDING_COLUMNS) for row in valid
    )


@pytest.mark.parametrize("max_broadcast", JOIN_STRATEGIES)
def test_deduplication_keeps_one_row_with_smallest_id_per_group(spark, max_broadcast):
    expected = [(1, "a1"), (5, "b"), (None, "c"), (1, "d"), (None, "e"), (9, None)]
    duplicates = [
        (2, "a2"),
        (2, "a2"),
        (None, "a1"),
        *[(5, "b")] * 50,
        (6, "b"),
        (None, "c"),
        (None, None),
    ]
    docs = documents(spark, duplicates + expected)
    deduplicated_df = removal.deduplicate_by_group(docs, verdicts(docs), max_broadcast)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "*") == Counter(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in ("web", None, "books", "news")]
    input_dfs = [
        create_small_df(spark, order, "doc_id long, text string, source string")
        for order in (rows, rows[::-1])
    ]
    forward_result, reversed_result = (
        removal.deduplicate_by_group(docs, verdicts(docs)).collect()
        for docs in input_dfs
    )
    assert len(forward_result) == 1 and forward_result == reversed_result
