"""Market reports over the flat sales view (and a few straight over silver).

Every report takes a DataFrame with the flat view's columns, so it runs the
same over the published view, over fact and dimension tables joined on the
fly, or over rows derived from silver.  Sums are exact decimals; rounding is
half away from zero; every ranking is total (ties broken by the group keys,
NULLs last), so results never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.labels import DECADE_PERIODS, SCORE_BANDS, decade_label, period_label, value_band
from tessera.functions.measures import exact, exact_sum, mean_rounded, round_half_away, round_ratio
from tessera.operators.ranking import dense_rank_within, top_k, top_n_per_group

TOTAL = "total_sales"


def _known(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------- decades


def platform_leaders(flat: DataFrame, n: int = 5, denominator: str = "kept") -> DataFrame:
    """Top ``n`` canonical platforms per decade by sales, with a share.

    ``denominator="kept"``: ranks the sums rounded to one decimal and divides
    by the kept rows' combined rounded sales (a share of the leaders).
    ``denominator="all"``: ranks exact sums and divides by the decade's exact
    total (a share of the decade).
    """
    rows = _known(flat, TOTAL, "decade")
    sums = rows.groupBy("decade", "platform").agg(exact_sum(TOTAL).alias("exact_sales"))
    if denominator == "kept":
        rounded = sums.withColumn("rounded", F.round("exact_sales", 1))
        order = [F.col("rounded").desc(), F.col("platform").asc_nulls_last()]
        top = top_n_per_group(rounded, ["decade"], order, n, "rn")
        kept_total = F.sum("rounded").over(Window.partitionBy("decade"))
        return top.select(
            "decade", "platform",
            F.col("rounded").cast("double").alias("sales"),
            round_ratio(F.col("rounded"), kept_total, 1).alias("share_pct"),
        )
    if denominator == "all":
        with_total = sums.withColumn("decade_total", F.sum("exact_sales").over(Window.partitionBy("decade")))
        order = [F.col("exact_sales").desc(), F.col("platform").asc_nulls_last()]
        top = top_n_per_group(with_total, ["decade"], order, n, "rn")
        return top.select(
            "decade", "platform",
            round_half_away("exact_sales", 1).alias("sales"),
            round_ratio("exact_sales", "decade_total", 1).alias("share_pct"),
        )
    raise ValueError("denominator must be 'kept' or 'all'")


def regional_sales(flat: DataFrame) -> DataFrame:
    """Per decade: NA, JP, PAL, other and worldwide sums, each to one decimal.

    Regional values of rows without a worldwide total are left out.
    """
    rows = _known(flat, TOTAL, "decade")
    return rows.groupBy("decade").agg(
        *[round_half_away(exact_sum(m), 1).alias(m)
          for m in ("na_sales", "jp_sales", "pal_sales", "other_sales", TOTAL)]
    )


def family_decade_share(flat: DataFrame) -> DataFrame:
    """Each decade's sales split across platform families, with shares of the decade."""
    rows = _known(flat, TOTAL, "decade")
    sums = rows.groupBy("decade", "platform_family").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"), exact_sum(TOTAL).alias("s"))
    total = F.sum("s").over(Window.partitionBy("decade"))
    return sums.select(
        "decade", "platform_family", "listings",
        round_half_away("s", 1).alias("sales"),
        round_ratio(F.col("s"), total, 1).alias("share_pct"),
    )


def genre_decade_mix(flat: DataFrame) -> DataFrame:
    """Each decade's sales by genre: share of the decade and rank (ties share a rank)."""
    rows = _known(flat, TOTAL, "decade")
    sums = rows.groupBy("decade", "genre").agg(exact_sum(TOTAL).alias("s"))
    ranked = dense_rank_within(sums, ["decade"], "s", "genre_rank")
    total = F.sum("s").over(Window.partitionBy("decade"))
    return ranked.select(
        "decade", "genre",
        round_half_away("s", 1).alias("sales"),
        round_ratio(F.col("s"), total, 1).alias("share_pct"),
        F.col("genre_rank").cast("int"),
    )


def developer_leaders(flat: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling developers (the title dimension's) of each decade."""
    rows = _known(flat, TOTAL, "decade", "developer")
    sums = rows.groupBy("decade", "developer").agg(exact_sum(TOTAL).alias("s"))
    top = top_n_per_group(sums, ["decade"], [F.col("s").desc(), F.col("developer").asc()], n, "dev_rank")
    return top.select("decade", "developer", round_half_away("s", 1).alias("sales"),
                      F.col("dev_rank").cast("int"))


def score_sales_correlation(flat: DataFrame) -> DataFrame:
    """Per decade: pairs, Pearson correlation of score and sales, and plain means."""
    rows = _known(flat, "critic_score", TOTAL, "decade")
    stats = rows.groupBy("decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.corr("critic_score", TOTAL).alias("_r"),
        F.var_pop("critic_score").alias("_vs"),
        F.var_pop(TOTAL).alias("_vt"),
        F.avg("critic_score").alias("mean_score"),
        F.avg(TOTAL).alias("mean_sales"),
    )
    valid = (F.col("pairs") >= 2) & (F.col("_vs") > 0) & (F.col("_vt") > 0)
    return stats.select("decade", "pairs", F.when(valid, F.col("_r")).alias("pearson"),
                        "mean_score", "mean_sales")


# ---------------------------------------------------------------- publishers


def genre_publisher_top(flat: DataFrame, years: tuple[int, int] = (2010, 2019), k: int = 10) -> DataFrame:
    """The ``k`` genre × publisher pairs with the most sales of games released in ``years``."""
    first, last = years
    rows = _known(flat, TOTAL, "publisher").where(F.col("year_id").between(first, last))
    sums = rows.groupBy("genre", "publisher").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.round(exact_sum(TOTAL), 1).alias("r"),
    )
    order = [F.col("r").desc(), F.col("genre").asc_nulls_last(), F.col("publisher").asc_nulls_last()]
    top = top_k(sums, order, k)
    return top.select(F.col("rank").cast("int"), "genre", "publisher", "listings",
                      F.col("r").cast("double").alias("sales"))


def _period_sums(flat: DataFrame, by: str, periods: Sequence[tuple[str, int, int]]) -> DataFrame:
    first = min(p[1] for p in periods)
    last = max(p[2] for p in periods)
    rows = _known(flat, TOTAL, "publisher").where(F.col("year_id").between(first, last))
    labelled = rows.withColumn("period", period_label("year_id", periods)).where(F.col("period").isNotNull())
    return labelled.groupBy("period", by).agg(exact_sum(TOTAL).alias("s"))


def publisher_share(flat: DataFrame, periods: Sequence[tuple[str, int, int]] = DECADE_PERIODS,
                    n: int = 5, by: str = "publisher", ranked: bool = False) -> DataFrame:
    """Top ``n`` publishers (or groups, ``by="publisher_group"``) per period by exact sales,
    with their share of all known-publisher sales of the period and, if ``ranked``, their rank."""
    sums = _period_sums(flat, by, periods)
    with_total = sums.withColumn("market", F.sum("s").over(Window.partitionBy("period")))
    top = top_n_per_group(with_total, ["period"], [F.col("s").desc(), F.col(by).asc()], n)
    return top.select("period", by, round_half_away("s", 1).alias("sales"),
                      round_ratio("s", "market", 1).alias("share_pct"), *(["rank"] if ranked else []))


def publisher_concentration(flat: DataFrame, periods: Sequence[tuple[str, int, int]] = DECADE_PERIODS,
                            n: int = 5) -> DataFrame:
    """Per period: market size, the top ``n`` publishers' combined sales and share, publisher count."""
    sums = _period_sums(flat, "publisher", periods)
    order = [F.col("s").desc(), F.col("publisher").asc()]
    ranked = sums.withColumn("rn", F.row_number().over(Window.partitionBy("period").orderBy(*order)))
    per_period = ranked.groupBy("period").agg(
        F.sum("s").alias("market"),
        F.sum(F.when(F.col("rn") <= n, F.col("s"))).alias("top"),
        F.count(F.lit(1)).cast("bigint").alias("publishers"),
    )
    return per_period.select(
        "period",
        round_half_away("market", 1).alias("market_sales"),
        round_half_away("top", 1).alias("top5_sales"),
        round_ratio("top", "market", 1).alias("top5_share_pct"),
        "publishers",
    )


def publisher_yearly_rank(flat: DataFrame, max_rank: int = 10) -> DataFrame:
    """Publishers ranked by sales within each release year; tied rows share a rank and all stay."""
    rows = _known(flat, "year_id", "publisher", TOTAL)
    sums = rows.groupBy("year_id", "publisher").agg(exact_sum(TOTAL).alias("s"))
    ranked = dense_rank_within(sums, ["year_id"], "s", "sales_rank").where(F.col("sales_rank") <= max_rank)
    return ranked.select(F.col("year_id").cast("int"), "publisher", round_half_away("s", 2).alias("sales"),
                         F.col("sales_rank").cast("int"))


# ---------------------------------------------------------------- scores


def sales_by_score_band(flat: DataFrame, bands: Sequence[tuple[str, float | None]] = SCORE_BANDS) -> DataFrame:
    """Per critic score band present: listings, exact mean sales (3 decimals), lowest score."""
    rows = _known(flat, "critic_score", TOTAL).withColumn("band", value_band("critic_score", bands))
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        mean_rounded(TOTAL, 3).alias("avg_sales"),
        F.min("critic_score").alias("min_score"),
    )


def acclaimed_best_sellers(flat: DataFrame, min_score: float = 9.0, k: int = 100) -> DataFrame:
    """The ``k`` best-selling listings scoring at least ``min_score``."""
    rows = _known(flat, TOTAL).where(F.col("critic_score") >= F.lit(min_score))
    shaped = rows.select(
        "title", "platform", "platform_code",
        F.col("year_id").cast("int").alias("year"),
        "publisher",
        round_half_away(exact("critic_score"), 1).alias("critic_score"),
        F.round(exact(TOTAL), 2).alias("r"),
    )
    order = [F.col("r").desc(), F.col("title").asc_nulls_last(), F.col("platform_code").asc_nulls_last()]
    top = top_k(shaped, order, k)
    return top.select(F.col("rank").cast("int"), "title", "platform", "year", "publisher", "critic_score",
                      F.col("r").cast("double").alias("sales"))


# ---------------------------------------------------------------- years and platforms


def yearly_market_totals(flat: DataFrame) -> DataFrame:
    """Per release year: listings, distinct titles, listings with sales and total sales."""
    rows = flat.where(F.col("year_id").isNotNull())
    return rows.groupBy(F.col("year_id").cast("int").alias("year_id")).agg(
        F.min("decade").alias("decade"),
        F.min("in_sales_window").alias("in_sales_window"),
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_distinct("title").cast("bigint").alias("titles"),
        F.count(TOTAL).cast("bigint").alias("sales_listings"),
        round_half_away(exact_sum(TOTAL), 2).alias("sales"),
    )


def platform_yoy_growth(flat: DataFrame) -> DataFrame:
    """Each platform's sales per release year and the change against the previous year."""
    rows = _known(flat, "year_id", "platform", TOTAL)
    sums = rows.groupBy("platform", "year_id").agg(exact_sum(TOTAL).alias("s"))
    w = Window.partitionBy("platform").orderBy("year_id")
    prev = F.when(F.lag("year_id").over(w) == F.col("year_id") - 1, F.lag("s").over(w))
    with_prev = sums.withColumn("p", prev)
    return with_prev.select(
        "platform", F.col("year_id").cast("int"),
        round_half_away("s", 2).alias("sales"),
        round_half_away("p", 2).alias("prev_sales"),
        round_ratio(F.col("s") - F.col("p"), F.col("p"), 1).alias("growth_pct"),
    )


def regional_share_by_family(flat: DataFrame) -> DataFrame:
    """Per platform family: how its regional sales divide among the four regions."""
    regions = ("na_sales", "jp_sales", "pal_sales", "other_sales")
    rows = _known(flat, *regions)
    sums = rows.groupBy("platform_family").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        *[exact_sum(r).alias(r) for r in regions],
    )
    all_regions = sum((F.col(r) for r in regions[1:]), F.col(regions[0]))
    return sums.select(
        "platform_family", "listings",
        *[round_ratio(F.col(r), all_regions, 1).alias(r.replace("_sales", "_pct")) for r in regions],
    )


# ---------------------------------------------------------------- silver-based


def title_cross_platform_totals(silver: DataFrame) -> DataFrame:
    """Per title: platform codes, families, total sales and its best-selling code."""
    rows = silver.where(F.col("title").isNotNull())
    best = F.min(F.struct(
        F.col(TOTAL).isNull().alias("n"), (-F.col(TOTAL)).alias("v"),
        F.col("platform_code").isNull().alias("cn"), F.col("platform_code").alias("c"),
    ))
    agg = rows.groupBy("title").agg(
        F.count_distinct("platform_code").cast("bigint").alias("platform_codes"),
        F.count_distinct("platform_family").cast("bigint").alias("families"),
        exact_sum(TOTAL).alias("s"),
        best.alias("b"),
    )
    return agg.select(
        "title", "platform_codes", "families",
        round_half_away("s", 2).alias("sales"),
        F.when(~F.col("b.n"), F.col("b.c")).alias("best_platform_code"),
    )


def family_exclusives(silver: DataFrame) -> DataFrame:
    """Per platform family: titles, titles found on that family only, and their sales share."""
    rows = silver.where(F.col("title").isNotNull())
    by_title = Window.partitionBy("title")
    tagged = rows.withColumn(
        "exclusive",
        F.min("platform_family").over(by_title).eqNullSafe(F.max("platform_family").over(by_title))
        & F.max(F.col("platform_family").isNull().cast("int")).over(by_title).eqNullSafe(
            F.min(F.col("platform_family").isNull().cast("int")).over(by_title)),
    )
    agg = tagged.groupBy("platform_family").agg(
        F.count_distinct("title").cast("bigint").alias("titles"),
        F.count_distinct(F.when(F.col("exclusive"), F.col("title"))).cast("bigint").alias("exclusive_titles"),
        F.sum(F.when(F.col("exclusive"), exact(TOTAL))).alias("ex"),
        exact_sum(TOTAL).alias("all"),
    )
    return agg.select(
        "platform_family", "titles", "exclusive_titles",
        round_ratio(F.coalesce(F.col("ex"), F.lit(0).cast("decimal(24,6)")), F.col("all"), 1)
        .alias("exclusive_sales_pct"),
    )


def platform_lifecycle(silver: DataFrame) -> DataFrame:
    """Per canonical platform: first, last and peak release year, peak and total sales."""
    rows = _known(silver, "release_year", TOTAL, "platform")
    per_year = rows.groupBy("platform", "release_year").agg(exact_sum(TOTAL).alias("s"))
    peak = F.min(F.struct((-F.col("s")).alias("neg"), F.col("release_year").alias("y"), F.col("s").alias("s")))
    agg = per_year.groupBy("platform").agg(
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count(F.lit(1)).cast("bigint").alias("active_years"),
        peak.alias("pk"),
        F.sum("s").alias("all"),
    )
    return agg.select(
        "platform", F.col("first_year").cast("int"), F.col("last_year").cast("int"), "active_years",
        F.col("pk.y").cast("int").alias("peak_year"),
        round_half_away(F.col("pk.s"), 2).alias("peak_sales"),
        round_half_away("all", 2).alias("total_sales"),
    )


def regional_sum_mismatch(silver: DataFrame, allowance: str = "0.05") -> DataFrame:
    """Per decade: rows whose regional sales miss the worldwide total by more than ``allowance``."""
    from decimal import Decimal

    measures = (TOTAL, "na_sales", "jp_sales", "pal_sales", "other_sales")
    checked = None
    for m in measures:
        checked = F.col(m).isNotNull() if checked is None else checked & F.col(m).isNotNull()
    diff = F.abs(exact(TOTAL) - (exact("na_sales") + exact("jp_sales") + exact("pal_sales")
                                 + exact("other_sales")))
    rows = silver.select(
        F.when(F.col("release_year").isNotNull(), decade_label("release_year")).alias("decade"),
        checked.alias("checked"),
        F.when(checked, diff).alias("diff"),
    )
    return rows.groupBy("decade").agg(
        F.count_if(F.col("checked")).cast("bigint").alias("checked_rows"),
        F.count_if(F.col("checked") & (F.col("diff") > F.lit(Decimal(allowance)))).cast("bigint")
        .alias("mismatched_rows"),
        round_half_away(F.max("diff"), 2).alias("max_abs_diff"),
    )


def quality_flags_by_year(silver: DataFrame) -> DataFrame:
    """Per release year (NULL included): listings, flags and gaps."""
    return silver.groupBy(F.col("release_year").cast("int").alias("release_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.count_if(F.col("is_approximate_date")).cast("bigint").alias("approximate_dates"),
        F.count_if(F.col("is_placeholder_image")).cast("bigint").alias("placeholder_images"),
        F.count_if(~F.col("has_sales")).cast("bigint").alias("missing_sales"),
        F.count_if(~F.col("has_score")).cast("bigint").alias("missing_score"),
        F.count_if(F.col("publisher").isNull()).cast("bigint").alias("null_publishers"),
    )


# ---------------------------------------------------------------- chart datasets


def stacked_series(regional: DataFrame) -> DataFrame:
    """Decade regional sums in long form with each segment's stacked base (NULL counts as 0)."""
    regions = (("NA", 1, "na_sales"), ("JP", 2, "jp_sales"), ("PAL", 3, "pal_sales"), ("Other", 4, "other_sales"))
    long = regional.select(
        "decade",
        F.explode(F.array(*[
            F.struct(F.lit(label).alias("region"), F.lit(order).alias("region_order"),
                     F.coalesce(F.col(col), F.lit(0.0)).alias("value"))
            for label, order, col in regions
        ])).alias("r"),
    ).select("decade", "r.region", F.col("r.region_order").cast("int").alias("region_order"), "r.value")
    w = Window.partitionBy("decade").orderBy("region_order").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum(exact("value")).over(w), F.lit(0).cast("decimal(24,6)"))
    return long.withColumn("base", base.cast("double"))


def leader_bars(leaders: DataFrame, exclude_decades: Sequence[str] = ("2020",)) -> DataFrame:
    """Platform leaders without the excluded decades, with a bar rank per decade."""
    rows = leaders.where(~F.col("decade").isin(list(exclude_decades)))
    w = Window.partitionBy("decade").orderBy(F.col("sales").desc(), F.col("platform").asc_nulls_last())
    return rows.withColumn("bar_rank", F.row_number().over(w).cast("int"))


def pair_bars(top: DataFrame, left: str = "genre", right: str = "publisher", sep: str = " × ") -> DataFrame:
    """Labelled bars ``left × right``; the label is NULL when either part is."""
    return top.select("rank", F.concat(F.col(left), F.lit(sep), F.col(right)).alias("label"), "sales")


def title_bars(best: DataFrame, k: int = 15, width: int = 32) -> DataFrame:
    """The first ``k`` ranks labelled with the title's first ``width`` characters and the score."""
    rows = best.where(F.col("rank") <= k)
    label = F.concat(F.substring("title", 1, width), F.lit(" ("),
                     F.format_string("%.1f", F.col("critic_score")), F.lit(")"))
    return rows.select("rank", label.alias("label"), "sales")


def publisher_hhi_by_year(flat: DataFrame) -> DataFrame:
    """Per release year: the Herfindahl-Hirschman index of publisher sales shares (0 to 10,000).

    Shares are of known-publisher sales with a worldwide total; the index is
    the sum of squared percentage shares, rounded to one decimal, alongside
    the number of publishers, the market size and the leader's share.
    """
    rows = _known(flat, "year_id", "publisher", TOTAL)
    sums = rows.groupBy("year_id", "publisher").agg(exact_sum(TOTAL).alias("s"))
    w = Window.partitionBy("year_id")
    shares = sums.withColumn("market", F.sum("s").over(w)).withColumn(
        "share", F.col("s").cast("double") / F.col("market").cast("double"))
    leader = F.min(F.struct((-F.col("s")).alias("neg"), F.col("publisher").alias("p"), F.col("s").alias("s")))
    agg = shares.where(F.col("market") > 0).groupBy("year_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("publishers"),
        F.first("market").alias("market"),
        F.sum(F.pow(F.col("share") * 100.0, 2)).alias("hhi"),
        leader.alias("lead"),
    )
    return agg.select(
        F.col("year_id").cast("int"), "publishers",
        round_half_away("market", 2).alias("market_sales"),
        F.round("hhi", 1).alias("hhi"),
        F.col("lead.p").alias("top_publisher"),
        round_ratio(F.col("lead.s"), F.col("market"), 1).alias("top_share_pct"),
    )


# ---------------------------------------------------------------- summaries

CUBE_DIMENSIONS = ("decade", "platform_family", "genre", "publisher_group")


def sales_cube(flat: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Listings, distinct titles and sales for every combination of the dimensions, subtotals and grand total included.

    ``grouped_by`` names the dimensions of a row's grouping, which tells a NULL value from a subtotal.
    A title's rows are brought together once.  In each grouping the first of them with its values counts
    the title, so the groupings are combined before they are moved and no title travels with them.
    """
    games = _known(flat, TOTAL).groupBy("title").agg(F.collect_list(F.struct(*dimensions, exact(TOTAL).alias("sales"))).alias("rows"))
    placed = games.select("title", "rows", F.posexplode("rows").alias("place", "row"))
    row = F.col("row")

    def grouping(names: Sequence[str]) -> Column:
        def alike(other: Column) -> Column:
            return reduce(and_, [other[d].eqNullSafe(row[d]) for d in names], F.lit(True))

        first = F.col("title").isNotNull() & ~F.exists(F.slice("rows", F.lit(1), F.col("place")), alike)
        return F.struct(F.lit(",".join(names)).alias("grouped_by"),
                        *[F.when(F.lit(d in names), row[d]).alias(d) for d in dimensions], first.alias("first"))

    groupings = [names for n in range(len(dimensions) + 1) for names in combinations(dimensions, n)]
    cube = placed.select(F.inline(F.array(*[grouping(g) for g in groupings])), row["sales"].alias("_sales")).groupBy("grouped_by", *dimensions).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("first").alias("titles"), F.sum("_sales").alias("sum"))
    return cube.select("grouped_by", *dimensions, "listings", "titles", round_half_away("sum", 2).alias("sales"))


def series_name(entry: str) -> Column:
    """The series of an entry: what stands before the first colon, without the instalment's number."""
    head = F.trim(F.substring_index(F.col(entry), ":", 1))
    return F.regexp_replace(F.when(head == "", F.col(entry)).otherwise(head), r"^(.*[^ ]) +([0-9]+|ii|iii|iv|v|vi|vii|viii|ix|x)$", "$1")


def series_sales(silver: DataFrame) -> DataFrame:
    """Per game series its entries, years, total sales and best-selling entry.

    An entry is a title without regard to case and spacing, so its copies on several platforms add up.
    """
    entry = F.trim(F.regexp_replace(F.lower("title"), "[ \u00a0]+", " "))
    entries = (silver.withColumn("entry", entry).where("entry <> ''").groupBy("entry")
               .agg(F.min("release_year").alias("first"), F.max("release_year").alias("last"), exact_sum(TOTAL).alias("sum")))
    best = F.min(F.when(F.col("sum").isNotNull(), F.struct(-F.col("sum"), F.col("entry").alias("entry"))))
    return entries.groupBy(series_name("entry").alias("series")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("first").alias("first_year"), F.max("last").alias("last_year"),
        round_half_away(F.sum("sum"), 2).alias("sales"), best["entry"].alias("best_entry"))


# ---------------------------------------------------------------- release months and generations


def release_month_sales(silver: DataFrame) -> DataFrame:
    """Per genre and release month: listings, mean sales, the mean against the genre's own, and the month's rank.

    Approximate release dates are left out.  Months are ranked by exact sums in millionths, so equal means share a rank.
    """
    rows = _known(silver, "genre", "release_date", TOTAL).where(~F.col("is_approximate_date"))
    months = rows.groupBy("genre", F.month("release_date").alias("release_month")).agg(F.count(F.lit(1)).alias("listings"), exact_sum(TOTAL).alias("s"))
    genre = Window.partitionBy("genre")
    mean = (F.col("s") * 1_000_000).cast("double") / F.col("listings")
    return months.withColumns({"all_listings": F.sum("listings").over(genre), "all_sales": F.sum("s").over(genre)}).select(
        "genre", "release_month", "listings",
        round_ratio(F.col("s"), F.col("listings").cast("decimal(20,0)"), 3, 1).alias("avg_sales"),
        round_ratio(F.col("s").cast("decimal(24,6)") * F.col("all_listings").cast("decimal(13,0)"),
                    F.col("all_sales").cast("decimal(24,6)") * F.col("listings").cast("decimal(13,0)"), 1).alias("index_pct"),
        F.rank().over(genre.orderBy(mean.desc())).alias("month_rank"))


def generation_overlap(silver: DataFrame, platform_codes: DataFrame, generations: DataFrame) -> DataFrame:
    """For adjacent hardware generations of a platform family: the titles sold on both, and their share of sales.

    Each title's sales are summed per generation once; its next generation is the following row of the
    same title, so titles are never joined with themselves.
    """
    steps = platform_codes.join(generations.where("generation is not null"), "platform_code").select("platform_code", "platform_family", "generation")
    pairs = steps.select("platform_family", "generation").distinct().withColumn(
        "newer", F.lead("generation").over(Window.partitionBy("platform_family").orderBy("generation"))).where("newer is not null")
    titles = silver.where("title <> ''").select("title", "platform_code", TOTAL, "release_year").join(steps, "platform_code").groupBy(
        "platform_family", "title", "generation").agg(F.coalesce(exact_sum(TOTAL), F.lit(0).cast("decimal(34,6)")).alias("s"), F.max("release_year").alias("last_year"))
    totals = titles.groupBy("platform_family", "generation").agg(F.sum("s").alias("all_sales"))
    following = Window.partitionBy("platform_family", "title").orderBy("generation")
    both = titles.withColumns({"next": F.lead("generation").over(following), "next_s": F.lead("s").over(following)}).join(
        pairs.withColumnRenamed("newer", "next"), ["platform_family", "generation", "next"]).groupBy("platform_family", "generation").agg(
        F.count(F.lit(1)).alias("shared"), F.sum("s").alias("older_s"), F.sum("next_s").alias("newer_s"), F.max("last_year").alias("last_older_year"))
    newer_totals = totals.withColumnsRenamed({"generation": "newer", "all_sales": "newer_all"})
    zero = F.lit(0).cast("decimal(34,6)")
    older, newer, old_all, new_all = (F.coalesce(c, zero).cast("decimal(30,6)") for c in ("older_s", "newer_s", "all_sales", "newer_all"))
    return pairs.join(totals, ["platform_family", "generation"], "left").join(newer_totals, ["platform_family", "newer"], "left").join(
        both, ["platform_family", "generation"], "left").select(
        "platform_family", F.col("generation").alias("older_generation"), F.col("newer").alias("newer_generation"),
        F.coalesce("shared", F.lit(0)).alias("shared_titles"), round_ratio(older + newer, old_all + new_all, 1).alias("shared_sales_pct"),
        round_ratio(older, older + newer, 1).alias("older_sales_pct"), "last_older_year")
