"""A curated lookup that names a code twice is refused before it can multiply rows."""

from __future__ import annotations

import pytest

from tessera.plans.silver import platform_lookup

SCHEMA = "platform_code string, platform string, platform_family string"


def test_a_repeated_code_is_refused(spark):
    codes = [("A", "Alpha", "F"), ("a", "Alpha", "F"), ("B", "Beta", "F")]  # case tells codes apart
    assert platform_lookup(spark.createDataFrame(codes, SCHEMA)).count() == 3
    with pytest.raises(Exception, match="lookup key platform_code repeats: B"):
        platform_lookup(spark.createDataFrame([*codes, ("B", "Other", "F")], SCHEMA)).collect()
