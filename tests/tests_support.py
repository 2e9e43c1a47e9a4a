"""Builders of small silver rows for tests."""

from __future__ import annotations

import datetime as dt

from tessera.plans.schema import SILVER_COLUMNS

_TYPES = {
    "critic_score": "double", "total_sales": "double", "na_sales": "double", "jp_sales": "double",
    "pal_sales": "double", "other_sales": "double", "release_date": "date", "last_update": "date",
    "file_id": "bigint", "loaded_at": "timestamp", "has_sales": "boolean", "has_score": "boolean",
    "release_year": "int", "is_approximate_date": "boolean", "is_generic_genre": "boolean",
    "is_placeholder_image": "boolean",
}


def silver_row(**values):
    """One silver row; unspecified columns take plain defaults."""
    base = {
        "title": "Game", "developer": "Dev", "platform_code": "P1", "genre": "Action", "publisher": "Pub",
        "critic_score": 7.0, "total_sales": 1.0, "na_sales": 0.5, "jp_sales": 0.2, "pal_sales": 0.2,
        "other_sales": 0.1, "release_date": dt.date(2005, 5, 5), "last_update": dt.date(2024, 1, 1),
        "image": "/covers/a.jpg", "file_id": 1, "platform": "Platform 1", "platform_family": "Family",
        "has_sales": True, "has_score": True, "release_year": 2005, "is_approximate_date": False,
        "is_generic_genre": False, "is_placeholder_image": False, "publisher_group": "Pub",
    }
    base.update(values)
    return tuple(base.get(c) for c in SILVER_COLUMNS)


silver_row.schema = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in SILVER_COLUMNS)
