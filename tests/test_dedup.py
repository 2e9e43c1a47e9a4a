"""Keeping one best row per key: ranking order, ties and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.dedup import asc, desc, keep_best
from tessera.plans.schema import CLEAN_COLUMNS
from tessera.plans.silver import best_listings

SCHEMA = ", ".join(
    f"{c} {t}" for c, t in [
        ("title", "string"), ("developer", "string"), ("platform_code", "string"), ("genre", "string"),
        ("publisher", "string"), ("critic_score", "double"), ("total_sales", "double"), ("na_sales", "double"),
        ("jp_sales", "double"), ("pal_sales", "double"), ("other_sales", "double"), ("release_date", "date"),
        ("last_update", "date"), ("image", "string"), ("file_id", "bigint"), ("source_file", "string"),
        ("source_name", "string"), ("source_url", "string"), ("license", "string"),
        ("collection_method", "string"), ("source_format", "string"), ("checksum", "string"),
        ("loaded_at", "timestamp"),
    ]
)


def row(title="T", code="P", score=None, sales=None, update=None, image=None, file_id=1, genre=None):
    return (title, None, code, genre, None, score, sales, None, None, None, None, None, update, image, file_id,
            None, None, None, None, None, None, None, None)


def test_score_outranks_higher_sales(spark):
    df = spark.createDataFrame([row(sales=9.0), row(sales=1.0, score=5.0, file_id=2)], SCHEMA)
    assert best_listings(df).first()["file_id"] == 2


def test_sales_outrank_score(spark):
    df = spark.createDataFrame([row(score=10.0), row(sales=0.0, file_id=2)], SCHEMA)
    assert best_listings(df).first()["file_id"] == 2


def test_later_update_then_ascending_tie_breaks(spark):
    df = spark.createDataFrame([
        row(sales=1.0, update=dt.date(2024, 1, 1), file_id=1),
        row(sales=1.0, update=dt.date(2024, 6, 1), file_id=2),
        row(sales=1.0, update=None, file_id=3),
    ], SCHEMA)
    assert best_listings(df).first()["file_id"] == 2
    tied = spark.createDataFrame([row(sales=1.0, image="b", file_id=1), row(sales=1.0, image="a", file_id=2),
                                  row(sales=1.0, image=None, file_id=3)], SCHEMA)
    assert best_listings(tied).first()["file_id"] == 2


def test_null_keys_form_their_own_group_and_rows_are_never_mixed(spark):
    df = spark.createDataFrame([
        row(title=None, sales=1.0, genre="A"), row(title=None, score=3.0, genre="B", file_id=2),
        row(title="x", sales=2.0), row(title="X", sales=3.0),
    ], SCHEMA)
    out = {(r["title"], r["file_id"]): r for r in best_listings(df).collect()}
    assert set(out) == {(None, 1), ("x", 1), ("X", 1)}
    kept = out[(None, 1)]
    assert kept["genre"] == "A" and kept["critic_score"] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([None, 0.0, 1.0, 2.5]),
                          st.sampled_from([None, 5.0, 9.0]), st.integers(1, 4)), min_size=1, max_size=25))
def test_survivors_do_not_depend_on_order_or_partitioning(spark, rows):
    data = [row(title=t, sales=s, score=c, file_id=f) for t, s, c, f in rows]
    first = sorted(map(tuple, best_listings(spark.createDataFrame(data, SCHEMA)).collect()), key=repr)
    shuffled = list(data)
    random.Random(len(data)).shuffle(shuffled)
    other = spark.createDataFrame(shuffled, SCHEMA).repartition(3)
    assert sorted(map(tuple, best_listings(other).collect()), key=repr) == first
    again = best_listings(best_listings(spark.createDataFrame(data, SCHEMA)))
    assert sorted(map(tuple, again.collect()), key=repr) == first


def test_generic_keep_best_descending_strings_rejected(spark):
    df = spark.createDataFrame([("k", "a")], "k string, v string")
    try:
        keep_best(df, ["k"], [desc("v")])
    except TypeError:
        pass
    else:
        raise AssertionError("descending text ranking should be refused")
    assert keep_best(df, ["k"], [asc("v")]).count() == 1


def test_columns_stay_in_order(spark):
    df = spark.createDataFrame([row(sales=1.0)], SCHEMA)
    assert best_listings(df).columns == list(CLEAN_COLUMNS)
