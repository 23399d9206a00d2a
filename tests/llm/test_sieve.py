"""The key prefilter keeps every matching row and drops most others before the shuffle."""

from cartlake.llm.runtime import prefilter_by_keys
from cartlake.sources.local_rows import create_local_df
from tests.llm.support import collect_records


def test_prefilter_keeps_only_matching_rows_with_duplicates_and_all_columns(spark):
    ids = [*range(-300, 300), 7, 2**63 - 1]
    keys = [*range(-294, 300, 7), 7, 2**63 - 1, 1000]
    df = create_local_df(
        spark, [(doc_id, 1) for doc_id in ids], "doc_id bigint, bits int"
    )
    keys_df = create_local_df(spark, [(doc_id,) for doc_id in keys], "doc_id bigint")
    actual = sorted(
        tuple(row.values())
        for row in collect_records(prefilter_by_keys(df, "doc_id", keys_df))
    )
    assert actual == sorted((doc_id, 1) for doc_id in ids if doc_id in keys)
