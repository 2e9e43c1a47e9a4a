"""Quality reports on small hand-built rows."""

from __future__ import annotations

from tessera.plans.quality import duplicate_key_report
from tessera.plans.schema import CLEAN_LISTING_COLUMNS

NUMBERS = ("critic_score", "total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales")
TYPES = dict.fromkeys(NUMBERS, "double") | {"release_date": "date", "last_update": "date"}


def cleansed(spark, rows):
    """Rows given as dicts of the columns that matter; the rest are NULL."""
    columns = [*CLEAN_LISTING_COLUMNS, "file_id"]
    schema = ", ".join(f"{c} {'bigint' if c == 'file_id' else TYPES.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def shuffled_bytes(df) -> int:
    """Size of all rows that the finished query moved between tasks."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            total += node.metrics().apply("dataSize").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_repeats_are_told_from_rows_that_differ_in_one_value(spark):
    rows = [{"title": "a", "genre": "x", "file_id": 1}, {"title": "a", "genre": "x", "file_id": 2}, {"title": "a", "publisher": "x", "file_id": 2},
            {"title": "b", "total_sales": 0.0, "file_id": 1}, {"title": "b", "total_sales": -0.0, "file_id": 1}, {"title": "b", "file_id": 1},
            {"title": "b", "genre": "", "file_id": 1}, {"title": "once", "file_id": 1}]
    found = {r["title"]: (r["rows"], r["exact_repeats"], r["files"]) for r in duplicate_key_report(cleansed(spark, rows)).collect()}
    assert found == {"a": (3, 1, 2), "b": (4, 1, 1)}


def test_repeats_are_counted_without_moving_whole_rows(spark):
    rows = [{"title": f"t{i // 2}", "developer": f"{i}" * 1000, "file_id": 1} for i in range(100, 300)]
    report = duplicate_key_report(cleansed(spark, rows))
    assert 0 < shuffled_bytes(report) < 200 * 1000
