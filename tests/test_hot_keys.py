"""Test skewed joins on computed keys: one key has a third of the rows and broadcast is disabled."""

from pyspark.sql import functions as F

from billflow.operators import substrings
from billflow.operators.statement_audits import find_masking_leaks
from billflow.schemas import BILL_ROWS
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    make_df,
    record,
    shuffled_bytes,
    to_tuples,
)

ROWS = 30_000


def assert_no_skew(df):
    sizes = [size for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())]
    assert sum(sizes) == ROWS and max(sizes) < ROWS / 5


def test_common_name_prefix_does_not_skew_partitions(spark, as_if_large):
    names_df = spark.range(ROWS).selectExpr(
        "id AS _row", "hex(4096 + IF(id % 3 = 0, 7, id)) AS name"
    )
    keywords_df = spark.range(ROWS).selectExpr("hex(4096 + id) AS keyword")
    assert_no_skew(
        substrings._filter_candidate_positions(names_df, "name", keywords_df)
    )


def test_leak_audit_finds_hot_transaction_number_without_shuffling_plaintext(
    spark, as_if_large
):
    # The transaction numbers are synthetic.
    numbers = [f"987654321098765432109876{n:04d}" for n in range(90)]
    records = [
        record(number, raw_note=f"see {numbers[n if n % 3 else 0]}")
        for n, number in enumerate(numbers)
    ]
    with shuffled_bytes(spark) as shuffle_chunks:
        leaks_df = find_masking_leaks(make_df(spark, BILL_ROWS, bill_rows(1, records)))
        expected = [(1, 19 + n, "raw_note", 1, n == 0 or n % 3 > 0) for n in range(90)]
        assert_same_rows(leaks_df, expected)
    shuffle_data = b"".join(shuffle_chunks)
    assert (
        masked(numbers[0]).encode() in shuffle_data
        and numbers[0][:24].encode() not in shuffle_data
    )
