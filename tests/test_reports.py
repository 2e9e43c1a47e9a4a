"""Market reports on small hand-built flat rows with known answers."""

from __future__ import annotations

from tessera.plans import reports
from tessera.plans.schema import FLAT_COLUMNS

TYPES = {
    "sale_id": "bigint", "title_id": "bigint", "platform_id": "bigint", "genre_id": "bigint",
    "publisher_id": "bigint", "year_id": "int", "in_sales_window": "boolean", "total_sales": "double",
    "na_sales": "double", "jp_sales": "double", "pal_sales": "double", "other_sales": "double",
    "critic_score": "double", "has_sales": "boolean", "has_score": "boolean", "is_approximate_date": "boolean",
    "is_placeholder_image": "boolean", "loaded_at": "timestamp",
}
SCHEMA = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in FLAT_COLUMNS)


def flat(spark, rows):
    """Rows given as dicts of the columns that matter; the rest are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in FLAT_COLUMNS) for r in rows], SCHEMA)


LEADERS = [30, 20, 15, 10, 5, 4, 4, 4, 4, 4]


def test_platform_share_of_kept_leaders_and_of_decade(spark):
    rows = [{"decade": "2000", "platform": f"P{i}", "total_sales": float(s), "year_id": 2001}
            for i, s in enumerate(LEADERS)]
    kept = {r["platform"]: r for r in reports.platform_leaders(flat(spark, rows), 5, "kept").collect()}
    assert kept["P0"]["share_pct"] == 37.5 and len(kept) == 5
    whole = {r["platform"]: r for r in reports.platform_leaders(flat(spark, rows), 5, "all").collect()}
    assert whole["P0"]["share_pct"] == 30.0 and whole["P0"]["sales"] == 30.0


def test_leader_ties_break_by_platform_with_null_last(spark):
    rows = [{"decade": "1990", "platform": p, "total_sales": 1.0} for p in ["B", None, "A", "C", "D", "E"]]
    got = [r["platform"] for r in reports.platform_leaders(flat(spark, rows), 5, "kept").collect()]
    assert sorted(got) == ["A", "B", "C", "D", "E"]


def test_publisher_share_and_concentration(spark):
    rows = [{"publisher": f"Pub{i}", "total_sales": float(s), "year_id": 2005} for i, s in enumerate(LEADERS)]
    rows.append({"publisher": None, "total_sales": 50.0, "year_id": 2005})
    share = {r["publisher"]: r["share_pct"] for r in reports.publisher_share(flat(spark, rows)).collect()}
    assert share["Pub0"] == 30.0 and len(share) == 5
    conc = reports.publisher_concentration(flat(spark, rows)).collect()
    assert len(conc) == 1
    c = conc[0]
    assert (c["period"], c["market_sales"], c["top5_sales"], c["top5_share_pct"], c["publishers"]) == (
        "2000s", 100.0, 80.0, 80.0, 10)


def test_regional_sum_of_nulls_is_null_and_stacks_as_zero(spark):
    rows = [{"decade": "1980", "total_sales": 1.0, "na_sales": 0.6, "jp_sales": None, "pal_sales": 0.3,
             "other_sales": 0.1}]
    regional = reports.regional_sales(flat(spark, rows))
    r = regional.first()
    assert r["jp_sales"] is None and r["na_sales"] == 0.6
    stack = {s["region"]: s for s in reports.stacked_series(regional).collect()}
    assert stack["JP"]["value"] == 0.0 and stack["PAL"]["base"] == 0.6
    assert stack["Other"]["base"] + stack["Other"]["value"] == 1.0


def test_score_bands_and_means(spark):
    rows = [{"critic_score": s, "total_sales": v} for s, v in [(5.9, 1.0), (6.0, 2.0), (8.99, 3.0), (9.0, 0.0005),
                                                             (10.0, 0.001)]]
    got = {r["band"]: r for r in reports.sales_by_score_band(flat(spark, rows)).collect()}
    assert set(got) == {"0-5", "6-6,9", "8-8,9", "9-10"}
    assert got["9-10"]["avg_sales"] == 0.001 and got["9-10"]["listings"] == 2


def test_acclaimed_rank_and_labels(spark):
    rows = [{"title": "Z" * 40, "platform": "P", "platform_code": "p", "critic_score": 9.5, "total_sales": 2.0},
            {"title": "B", "platform": "P", "platform_code": "p", "critic_score": 9.0, "total_sales": 2.0},
            {"title": "C", "platform": "P", "platform_code": "p", "critic_score": 8.9, "total_sales": 9.0}]
    best = reports.acclaimed_best_sellers(flat(spark, rows))
    got = [(r["rank"], r["title"]) for r in best.orderBy("rank").collect()]
    assert got == [(1, "B"), (2, "Z" * 40)]
    labels = {r["rank"]: r["label"] for r in reports.title_bars(best).collect()}
    assert labels[2] == "Z" * 32 + " (9.5)"


def test_yearly_growth_needs_the_previous_year(spark):
    rows = [{"platform": "P", "year_id": y, "total_sales": v} for y, v in [(2000, 2.0), (2001, 3.0), (2003, 1.0)]]
    got = {r["year_id"]: r for r in reports.platform_yoy_growth(flat(spark, rows)).collect()}
    assert got[2001]["growth_pct"] == 50.0 and got[2003]["prev_sales"] is None and got[2000]["growth_pct"] is None


def test_publisher_hhi(spark):
    rows = [{"publisher": p, "total_sales": v, "year_id": 2001} for p, v in [("A", 5.0), ("B", 5.0)]]
    rows += [{"publisher": "C", "total_sales": 4.0, "year_id": 2002}, {"publisher": None, "total_sales": 9.0,
                                                                      "year_id": 2002}]
    got = {r["year_id"]: r for r in reports.publisher_hhi_by_year(flat(spark, rows)).collect()}
    assert got[2001]["hhi"] == 5000.0 and got[2001]["publishers"] == 2 and got[2001]["top_publisher"] == "A"
    assert got[2002]["hhi"] == 10000.0 and got[2002]["top_share_pct"] == 100.0 and got[2002]["market_sales"] == 4.0


def test_sales_cube_counts_titles_once_per_group_and_moves_them_once(spark):
    rows = [("A", "1990", "PC", "Action", None, 1.0), ("A", "1990", "PC", None, None, 2.0), ("A", "2000", "PC", "Action", "G", 0.5),
            (None, "1990", "PC", "Action", "G", 4.0), ("B", "1990", "Phone", "Action", "G", None)]
    flat = spark.createDataFrame(rows, "title string, decade string, platform_family string, genre string, publisher_group string, total_sales double")
    cube = reports.sales_cube(flat)
    found = {(r["grouped_by"], r["decade"], r["genre"]): (r["listings"], r["titles"], r["sales"])
             for r in cube.where("grouped_by in ('', 'decade', 'genre')").collect()}
    assert found == {("", None, None): (4, 1, 7.5), ("decade", "1990", None): (3, 1, 7.0), ("decade", "2000", None): (1, 1, 0.5),
                     ("genre", None, "Action"): (3, 1, 5.5), ("genre", None, None): (1, 1, 2.0)}
    assert cube.groupBy("grouped_by").count().count() == 16
    plan = cube._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(moved) == 2 and sum("title" in line for line in moved) == 1
