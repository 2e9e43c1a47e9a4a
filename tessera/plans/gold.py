"""Gold: the sales star schema (five dimensions, one fact) and its flat view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleansing import generic_category_flag
from tessera.functions.keys import nullable_key, surrogate_key
from tessera.functions.labels import decade_label, in_window
from tessera.operators.profile import table_census
from tessera.operators.star import Dimension, build_dimension, key_collisions, orphan_counts
from tessera.plans.schema import (
    FACT_COLUMNS,
    FLAT_COLUMNS,
    GENERIC_GENRES,
    GOLD_TABLES,
    SALES_MEASURES,
    SALES_WINDOW,
)


def dimension_specs() -> dict[str, Dimension]:
    """How each dimension is built from silver, by table name."""
    return {
        "dim_title": Dimension(
            name="dim_title", key_column="title_id", natural_key="title",
            attributes={"developer": F.min("developer")},
        ),
        "dim_platform": Dimension(
            name="dim_platform", key_column="platform_id", natural_key="platform_code",
            attributes={"platform": F.min("platform"), "platform_family": F.min("platform_family")},
        ),
        "dim_genre": Dimension(
            name="dim_genre", key_column="genre_id", natural_key="genre",
            derived={"is_generic_genre": generic_category_flag("genre", GENERIC_GENRES)},
        ),
        "dim_publisher": Dimension(
            name="dim_publisher", key_column="publisher_id", natural_key="publisher",
            attributes={"publisher_group": F.min("publisher_group")}, drop_null=True,
        ),
        "dim_year": Dimension(
            name="dim_year", key_column="year_id", natural_key="release_year", natural_name="year_id",
            derived={"decade": decade_label("year_id"),
                     "in_sales_window": in_window("year_id", *SALES_WINDOW)},
            drop_null=True, key_is_value=True,
        ),
    }


def dim_title(silver: DataFrame) -> DataFrame:
    """One row per title (NULL included); the smallest non-NULL developer by code point."""
    return build_dimension(silver, dimension_specs()["dim_title"])


def dim_platform(silver: DataFrame) -> DataFrame:
    """One row per raw platform code (NULL included) with canonical name and family."""
    return build_dimension(silver, dimension_specs()["dim_platform"])


def dim_genre(silver: DataFrame) -> DataFrame:
    """One row per genre (NULL included) with the catch-all flag."""
    return build_dimension(silver, dimension_specs()["dim_genre"])


def dim_publisher(silver: DataFrame) -> DataFrame:
    """One row per known publisher with its company group."""
    return build_dimension(silver, dimension_specs()["dim_publisher"])


def dim_year(silver: DataFrame) -> DataFrame:
    """One row per observed release year: decade label and sales-window flag."""
    return build_dimension(silver, dimension_specs()["dim_year"]).select(
        F.col("year_id").cast("int"), "decade", "in_sales_window"
    )


def build_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_title": dim_title(silver),
        "dim_platform": dim_platform(silver),
        "dim_genre": dim_genre(silver),
        "dim_publisher": dim_publisher(silver),
        "dim_year": dim_year(silver),
    }


def build_fact(silver: DataFrame) -> DataFrame:
    """One fact row per silver row with its grain key and five foreign keys.

    Keys are computed from the row's own natural values, so the fact needs no
    join and no shuffle: it is a single projection over silver.
    """
    return silver.select(
        surrogate_key("title", "platform_code").alias("sale_id"),
        nullable_key("title").alias("title_id"),
        nullable_key("platform_code").alias("platform_id"),
        nullable_key("genre").alias("genre_id"),
        nullable_key("publisher").alias("publisher_id"),
        F.col("release_year").cast("int").alias("year_id"),
        *SALES_MEASURES,
        "critic_score", "has_sales", "has_score", "is_approximate_date", "is_placeholder_image",
        "loaded_at", "checksum",
    ).select(*FACT_COLUMNS)


def flat_view_sql(fact: str, dims: Mapping[str, str]) -> str:
    """SQL of the flattened star: every fact row with its dimension attributes."""
    return f"""
SELECT f.sale_id,
       f.title_id, t.title, t.developer,
       f.platform_id, p.platform_code, p.platform, p.platform_family,
       f.genre_id, g.genre,
       f.publisher_id, u.publisher, u.publisher_group,
       f.year_id, y.decade, y.in_sales_window,
       f.total_sales, f.na_sales, f.jp_sales, f.pal_sales, f.other_sales,
       f.critic_score, f.has_sales, f.has_score, f.is_approximate_date, f.is_placeholder_image,
       f.loaded_at, f.checksum
FROM {fact} f
LEFT JOIN {dims['dim_title']} t ON f.title_id = t.title_id
LEFT JOIN {dims['dim_platform']} p ON f.platform_id = p.platform_id
LEFT JOIN {dims['dim_genre']} g ON f.genre_id = g.genre_id
LEFT JOIN {dims['dim_publisher']} u ON f.publisher_id = u.publisher_id
LEFT JOIN {dims['dim_year']} y ON f.year_id = y.year_id
"""


def flatten_star(fact: DataFrame, dims: Mapping[str, DataFrame],
                 include: tuple[str, ...] = ("dim_title", "dim_platform", "dim_genre", "dim_publisher",
                                             "dim_year")) -> DataFrame:
    """The fact with the attributes of the dimensions in ``include`` (left joins on surrogate keys).

    Joining only the dimensions a report needs keeps the large title
    dimension out of plans that do not use it; with all five, the columns are
    those of the flat view.
    """
    attributes = {
        "dim_title": ("title_id", ["title", "developer"]),
        "dim_platform": ("platform_id", ["platform_code", "platform", "platform_family"]),
        "dim_genre": ("genre_id", ["genre"]),
        "dim_publisher": ("publisher_id", ["publisher", "publisher_group"]),
        "dim_year": ("year_id", ["decade", "in_sales_window"]),
    }
    out = fact
    for name in include:
        key, cols = attributes[name]
        out = out.join(dims[name].select(key, *cols), key, "left")
    if len(include) == len(attributes):
        return out.select(*FLAT_COLUMNS)
    return out


def flat_from_silver(silver: DataFrame, with_developer: bool = True) -> DataFrame:
    """Rows equal to the flat view's, derived from silver without the star joins.

    Every flat attribute except ``developer`` is a function of the silver row
    itself; ``developer`` is the title's dimension developer (the smallest one
    across the title's platforms), computed with a window over the title.
    Reports use this when they run straight from silver.
    """
    developer = (
        F.when(F.col("title").isNotNull(), F.min("developer").over(Window.partitionBy("title")))
        if with_developer else F.lit(None).cast("string")
    )
    code_known = F.col("platform_code").isNotNull()
    return silver.select(
        surrogate_key("title", "platform_code").alias("sale_id"),
        nullable_key("title").alias("title_id"),
        "title",
        developer.alias("developer"),
        nullable_key("platform_code").alias("platform_id"),
        "platform_code",
        F.when(code_known, F.col("platform")).alias("platform"),
        F.when(code_known, F.col("platform_family")).alias("platform_family"),
        nullable_key("genre").alias("genre_id"),
        "genre",
        nullable_key("publisher").alias("publisher_id"),
        "publisher",
        F.when(F.col("publisher").isNotNull(), F.col("publisher_group")).alias("publisher_group"),
        F.col("release_year").cast("int").alias("year_id"),
        F.when(F.col("release_year").isNotNull(), decade_label("release_year")).alias("decade"),
        F.when(F.col("release_year").isNotNull(),
               in_window("release_year", *SALES_WINDOW)).alias("in_sales_window"),
        *SALES_MEASURES,
        "critic_score", "has_sales", "has_score", "is_approximate_date", "is_placeholder_image",
        "loaded_at", "checksum",
    )


def gold_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each gold table, ordered by name."""
    return table_census({name: tables[name] for name in GOLD_TABLES})


def surrogate_key_collisions(tables: Mapping[str, DataFrame], fact_natural: DataFrame) -> DataFrame:
    """Key values shared by different natural keys in any dimension or the fact.

    ``fact_natural`` carries ``sale_id`` with its natural key (title, platform_code).
    """
    parts = [
        key_collisions(tables["dim_title"], "title_id", ["title"], "dim_title"),
        key_collisions(tables["dim_platform"], "platform_id", ["platform_code"], "dim_platform"),
        key_collisions(tables["dim_genre"], "genre_id", ["genre"], "dim_genre"),
        key_collisions(tables["dim_publisher"], "publisher_id", ["publisher"], "dim_publisher"),
        key_collisions(fact_natural, "sale_id", ["title", "platform_code"], "fact_sales"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and dangling foreign keys of the fact, one row per key column."""
    pairs = [("title_id", "dim_title"), ("platform_id", "dim_platform"), ("genre_id", "dim_genre"),
             ("publisher_id", "dim_publisher"), ("year_id", "dim_year")]
    parts = [orphan_counts(fact, fk, tables[dim], fk) for fk, dim in pairs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
