"""Column layouts of the video game sales mart, layer by layer."""

from __future__ import annotations

# The 14 columns of an export file, in file order.
RAW_COLUMNS = (
    "img", "title", "console", "genre", "publisher", "developer", "critic_score",
    "total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales",
    "release_date", "last_update",
)

# Lineage stamped on every bronze row, after the raw columns.
LINEAGE_COLUMNS = (
    "file_id", "source_file", "source_name", "source_url", "license",
    "collection_method", "source_format", "checksum", "loaded_at",
)

BRONZE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS

SALES_MEASURES = ("total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales")
REGIONAL_MEASURES = ("na_sales", "jp_sales", "pal_sales", "other_sales")

# Cleansed listing columns (title through image), then lineage.
CLEAN_LISTING_COLUMNS = (
    "title", "developer", "platform_code", "genre", "publisher", "critic_score",
    *SALES_MEASURES, "release_date", "last_update", "image",
)
CLEAN_COLUMNS = CLEAN_LISTING_COLUMNS + LINEAGE_COLUMNS

# Columns silver adds to each kept row.
SILVER_DERIVED = (
    "platform", "platform_family", "has_sales", "has_score", "release_year",
    "is_approximate_date", "is_generic_genre", "is_placeholder_image", "publisher_group",
)
SILVER_COLUMNS = CLEAN_COLUMNS + SILVER_DERIVED

LISTING_KEY = ("title", "platform_code")

FACT_COLUMNS = (
    "sale_id", "title_id", "platform_id", "genre_id", "publisher_id", "year_id",
    *SALES_MEASURES, "critic_score", "has_sales", "has_score", "is_approximate_date",
    "is_placeholder_image", "loaded_at", "checksum",
)

FLAT_COLUMNS = (
    "sale_id", "title_id", "title", "developer", "platform_id", "platform_code", "platform",
    "platform_family", "genre_id", "genre", "publisher_id", "publisher", "publisher_group",
    "year_id", "decade", "in_sales_window", *SALES_MEASURES, "critic_score", "has_sales",
    "has_score", "is_approximate_date", "is_placeholder_image", "loaded_at", "checksum",
)

# Gold table names, in census order.
GOLD_TABLES = ("dim_genre", "dim_platform", "dim_publisher", "dim_title", "dim_year", "fact_sales")

# Defaults of the domain rules.
FALLBACK_FAMILY = "Outro"
GENERIC_GENRES = ("Misc",)
PLACEHOLDER_SUFFIX = "default.jpg"
MISSING_SENTINELS = ("unknown",)
SCORE_RANGE = (0.0, 10.0)
SALES_WINDOW = (1980, 2024)
PLATFORM_RULE_NOTE = "curated platform mapping"
