"""Variant duplicates and backfilled products over the snapshot, checked against their SQL."""

import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.plans import crosswalk, migration

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_find_variant_duplicates(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(crosswalk.find_variant_duplicates(spark, folder), folder, crosswalk.FIND_VARIANT_DUPLICATES_SQL)


def test_variants_sharing_a_code_are_found(spark):
    assert crosswalk.find_variant_duplicates(spark, data_dir("odd")).count() > 0


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_referenced(spark, scale):
    folder = data_dir(scale)
    n = assert_same_rows(migration.backfill_referenced(spark, folder), folder, migration.BACKFILL_REFERENCED_SQL)
    assert n > 0
