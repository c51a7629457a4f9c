"""Tests for reusing rule and model reply indexes across loads. Names and replies are synthetic."""

from dataclasses import replace

from billflow.operators.classify import Classifier, classify_merchants, indexed_model
from billflow.schemas import MODEL_REPLIES
from tests.helpers import assert_same_rows, make_df, make_rules, shuffled_bytes

RULES = [("面馆", "餐饮"), ("北门面馆", "交通"), ("晨光超市", "购物"), ("面馆", "购物")]
REPLIES = [
    (1, "a", "餐饮"),
    (2, "a", "交通"),
    (3, "b", "餐饮"),
    (4, "b", None),
    (5, None, "餐饮"),
]

LABELS = [
    ("北门面馆", "餐饮", "rule"),
    ("新晨光超市", "购物", "rule"),
    ("a", "交通", "model"),
    ("b", None, "none"),
    ("c", None, "none"),
    (None, None, "none"),
]


def names(spark):
    return make_df(spark, "counterparty STRING", [label[:1] for label in LABELS])


def test_indexed_rules_are_not_read_again(spark, tmp_path, any_size):
    make_rules(spark, *RULES).write.parquet(str(tmp_path / "rules"))
    model = indexed_model(make_df(spark, MODEL_REPLIES, REPLIES))
    classifier = Classifier(
        spark.read.parquet(str(tmp_path / "rules")), model=model
    ).with_index()
    # Corrupt the source files so that any attempt to read them again fails.
    for file in (tmp_path / "rules").glob("*.parquet"):
        file.write_bytes(b"not parquet")
    assert_same_rows(classify_merchants(names(spark), classifier), LABELS)


def test_indexed_replies_are_not_shuffled_again(spark, as_if_large):
    model = indexed_model(
        make_df(spark, MODEL_REPLIES, [*REPLIES, (6, "d", "marked reply")])
    )
    with shuffled_bytes(spark) as shuffle_chunks:
        result = model(make_df(spark, "counterparty STRING", zip(["a", "marked name"])))
        assert_same_rows(result, [("a", "交通"), ("marked name", None)])
    shuffle_data = b"".join(shuffle_chunks)
    assert b"marked name" in shuffle_data and b"marked reply" not in shuffle_data


def test_replacing_rules_invalidates_index(spark):
    indexed = Classifier(make_rules(spark, *RULES)).with_index()
    updated = replace(indexed, rules=make_rules(spark, ("c", "交通")))
    assert_same_rows(
        classify_merchants(names(spark), updated).dropna(), [("c", "交通", "rule")]
    )
