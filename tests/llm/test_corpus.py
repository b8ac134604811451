from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from repocensus.llm import corpus
from tests.helpers import LARGE_DATA_CONF, settings
from tests.llm.corpora import COLLIDING_COLUMNS, documents, make_df


@pytest.mark.parametrize("chosen", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_take_returns_requested_copies_across_full_id_range(spark, chosen):
    copies = {
        -(2**63): 1,
        -65: 2,
        -64: 0,
        -1: 1,
        0: 0,
        1: 3,
        2: None,
        62: 0,
        63: 2,
        64: 1,
        127: 0,
        2**63 - 1: 2,
    }
    rows = [(doc_id, f"text {doc_id}") for doc_id in copies]
    extra_rows = [
        (1, "text 1"),
        (63, "the same id again"),
        (3, "undecided"),
        (None, "no id"),
    ]
    decisions_df = make_df(
        spark, [*copies.items(), (1, 3), (5, 1)], doc_id=pa.int64(), times=pa.int32()
    )
    with settings(spark, chosen):
        actual = corpus.take(
            documents(spark, rows + extra_rows), decisions_df, col("times")
        ).collect()
    assert sorted(actual) == [
        row + ("clash",) * len(COLLIDING_COLUMNS)
        for row in rows
        for _ in range(copies[row[0]] or 0)
    ]


def test_take_packs_consecutive_ids_into_few_broadcast_rows(spark):
    docs_df = spark.range(6_400).toDF("doc_id")
    with mock.patch.object(
        corpus, "broadcast_if_small", wraps=corpus.broadcast_if_small
    ) as broadcast_spy:
        assert corpus.take(docs_df, docs_df, col("doc_id") % 10 > 0).count() == 5_760
    assert sum(call.args[0].count() for call in broadcast_spy.call_args_list) == 100
