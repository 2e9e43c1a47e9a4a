"""The gold catalogue against plain Python, and intervals against comparing every pair."""

from __future__ import annotations

import random

from tessera.operators.intervals import best_covering
from tessera.plans import gold, jobs
from tessera.plans.catalog import MEANINGS, RANGED_NUMBERS, gold_catalog
from tests_support import silver_row


def described(rows, position, name, kind):
    values = [r[position] for r in rows]
    known = [v for v in values if v is not None]
    texts = sorted((v for v in known if kind == "string"), key=lambda t: t.encode())
    numbers = [float(v) for v in known if name in RANGED_NUMBERS]
    return (kind, len(values) - len(known), len(set(known)), texts[0] if texts else None, texts[-1] if texts else None,
            min(numbers, default=None), max(numbers, default=None))


def entries(catalogue):
    return {(r["table_name"], r["column_name"]): (r["data_type"], r["null_count"], r["distinct_values"], r["min_text"], r["max_text"],
                                                  r["min_number"], r["max_number"]) for r in catalogue.collect()}


def test_catalogue_equals_plain_counts(spark, odd):
    got = jobs.gold_data_catalog(spark, odd)
    assert all(r["description"] for r in got.collect())
    silver = jobs.listing_silver(spark, odd)
    tables = gold.build_dimensions(silver) | {"fact_sales": gold.build_fact(silver)}
    want = {}
    for table, df in tables.items():
        rows = df.collect()
        want |= {(table, name): described(rows, i, name, kind) for i, (name, kind) in enumerate(df.dtypes)}
    # The load time is the run's own.
    same = {k: v for k, v in entries(got).items() if k[1] != "loaded_at"}
    assert same == {k: v for k, v in want.items() if k[1] != "loaded_at"}


def test_empty_tables_keep_their_columns(spark):
    silver = spark.createDataFrame([], silver_row.schema)
    tables = gold.build_dimensions(silver) | {"fact_sales": gold.build_fact(silver)}
    got = entries(gold_catalog(spark, tables))
    assert len(got) == sum(len(t.columns) for t in tables.values())
    assert {v[1:] for v in got.values()} == {(0, 0, None, None, None, None)}
    assert {name for _, name in got} <= set(MEANINGS)


def test_best_covering_interval(spark):
    dice = random.Random(5)
    intervals = [(dice.choice("ab"), a := dice.randrange(70), a + dice.randrange(-1, 40), dice.randrange(1000)) for _ in range(60)]
    positions = [(k, p) for k in "ab" for p in range(0, 120)]
    got = best_covering(spark.createDataFrame(intervals, "k string, first bigint, last bigint, value int"),
                        spark.createDataFrame(positions, "k string, at bigint"), ["k"], "first", "last", "at", "value")
    want = {(k, p): min(v for i, a, b, v in intervals if i == k and a <= p <= b)
            for k, p in positions if any(i == k and a <= p <= b for i, a, b, _ in intervals)}
    assert {(r["k"], r["at"]): r["value"] for r in got.collect()} == want
