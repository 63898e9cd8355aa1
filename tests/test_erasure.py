"""Erased users leave no row behind, and results are those of tables that never held them."""

import os

import pytest
from reelrank.plans import erasure
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert assert_same(erasure.erase_users(spark, data), duck(data), erasure.ERASE_USERS_SQL) == 7
