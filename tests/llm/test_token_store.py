from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_DOCS,
    with_extra_columns,
    create_documents_df,
    generate_text,
    unpacked,
)
from tests.support import get_executed_plan, values
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.session import changed_settings


def count_scanned_rows(df):
    """Return the number of rows output by the ORC scan, before Spark's post-scan filter."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_edge_case_and_long_texts_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_file, plain_ids
):
    rows = [
        (60, generate_text(40_000, 1)),
        *EDGE_CASE_DOCS,
        *((500 - n, generate_text(n, n)) for n in range(40)),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "key", "shard", "ids", "start"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(docs_df, str(tmp_path), tokenizer_file, 0)
    assert len(list(tmp_path.glob("tokens/*.orc"))) == 3

    stored_rows = values(read_token_store(spark, str(tmp_path)).orderBy("start"))
    doc_ids, starts, token_counts, token_ids = zip(*stored_rows)
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert list(starts) == list(accumulate(token_counts, initial=0))[:-1]
    assert Counter(
        (i, n, *unpacked(ids)) for i, n, ids in zip(doc_ids, token_counts, token_ids)
    ) == Counter(
        (doc_id, len(plain_ids(text)) + 1, *plain_ids(text), 0) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def striped_store(spark, tmp_path_factory, tokenizer_file):
    """Write a token store as a single multi-stripe ORC file with only even document IDs."""
    store_dir = tmp_path_factory.mktemp("store")
    docs_df = create_documents_df(
        spark, ((2 * n, generate_text(20, n)) for n in range(6000))
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            docs_df,
            str(store_dir),
            tokenizer_file,
            0,
            1 << 14,
            rows_per_index_entry=1000,
        )
    return store_dir


def test_multi_stripe_file_is_split_across_partitions(spark, striped_store):
    (orc_path,) = striped_store.glob("tokens/*.orc")
    orc_file = orc.ORCFile(orc_path)
    assert (
        orc_file.nstripes > 3
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    max_partition_bytes = str(orc_path.stat().st_size // 3)
    with changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
    ):
        stored_df = read_token_store(spark, str(striped_store))
        partition_ids = values(stored_df.selectExpr("spark_partition_id()"))
    assert len(partition_ids) == 6000 and len(set(partition_ids)) >= 3


def test_point_lookup_reads_one_row_group(spark, striped_store, plain_ids):
    assert (
        count_scanned_rows(read_token_store(spark, str(striped_store), [7000])) <= 1000
    )
    result_df = read_token_store(spark, str(striped_store), [7000])
    assert "EqualTo(doc_id,7000)" in get_executed_plan(result_df)
    assert list(map(unpacked, values(result_df, "ids"))) == [
        [*plain_ids(generate_text(20, 3500)), 0]
    ]


def test_bloom_filter_prunes_missing_id_within_min_max_range(spark, striped_store):
    assert count_scanned_rows(read_token_store(spark, str(striped_store), [7001])) == 0


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, tokenizer_file):
    write_token_store(create_documents_df(spark, []), str(tmp_path), tokenizer_file, 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            create_documents_df(spark, [(1, "late")]), str(tmp_path), tokenizer_file, 0
        )
    assert read_token_store(spark, str(tmp_path)).collect() == []
