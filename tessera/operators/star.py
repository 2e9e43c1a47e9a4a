"""Star-schema building blocks: dimensions, facts and their checks.

Surrogate keys are pure functions of natural values (see
``tessera.functions.keys``), so a fact row gets its foreign keys from its own
columns: no join to the dimensions is needed, and a dimension built in another
run or on another cluster agrees with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import nullable_key, surrogate_key


@dataclass
class Dimension:
    """How to build one dimension from a source table.

    ``natural_key``: source column naming a member.  ``attributes``: output
    column → aggregate over the member's rows (e.g. ``F.min("developer")``).
    ``derived``: output column → expression over the key and attributes.
    ``drop_null``: leave out the NULL member.  ``key_is_value``: use the natural
    value itself as the key (e.g. a year) instead of a hash.
    """

    name: str
    key_column: str
    natural_key: str
    attributes: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)
    drop_null: bool = False
    key_is_value: bool = False
    natural_name: str | None = None

    def foreign_key(self, source_column: str | Column | None = None) -> Column:
        """The fact's foreign key for this dimension, NULL when the natural value is NULL."""
        src = source_column if source_column is not None else self.natural_key
        c = F.col(src) if isinstance(src, str) else src
        if self.key_is_value:
            return c
        return nullable_key(c)


def build_dimension(source: DataFrame, spec: Dimension) -> DataFrame:
    """One row per distinct natural value with its key, attributes and derived columns."""
    natural = spec.natural_name or spec.natural_key
    rows = source
    if spec.drop_null:
        rows = rows.where(F.col(spec.natural_key).isNotNull())
    grouped = rows.groupBy(F.col(spec.natural_key).alias(natural))
    members = grouped.agg(*[agg.alias(name) for name, agg in spec.attributes.items()]) \
        if spec.attributes else grouped.agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    if spec.derived:
        members = members.withColumns(dict(spec.derived))
    if spec.key_is_value:
        lead = [F.col(natural).alias(spec.key_column)] if natural != spec.key_column else [F.col(natural)]
    else:
        lead = [surrogate_key(natural).alias(spec.key_column), F.col(natural)]
    return members.select(*lead, *spec.attributes.keys(), *spec.derived.keys())


def key_collisions(table: DataFrame, key_column: str, natural_columns: Sequence[str],
                   table_name: str) -> DataFrame:
    """Key values that stand for more than one distinct natural key."""
    natural = F.struct(*[F.col(c) for c in natural_columns])
    return (
        table.groupBy(F.col(key_column).alias("key_value"))
        .agg(F.count_distinct(F.coalesce(F.to_json(natural), F.lit(""))).alias("natural_keys"))
        .where(F.col("natural_keys") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("bigint"),
                F.col("natural_keys").cast("bigint"))
    )


def orphan_counts(fact: DataFrame, fk_column: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """``fk_column``, fact rows with a NULL key, and rows whose key has no dimension row."""
    keys = dimension.select(F.col(dim_key).alias("_dk")).distinct()
    tagged = fact.select(F.col(fk_column).alias("_fk")).join(keys, F.col("_fk") == F.col("_dk"), "left")
    return tagged.agg(
        F.lit(fk_column).alias("fk_column"),
        F.count_if(F.col("_fk").isNull()).cast("bigint").alias("null_rows"),
        F.count_if(F.col("_fk").isNotNull() & F.col("_dk").isNull()).cast("bigint").alias("orphan_rows"),
    )
