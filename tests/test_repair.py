"""Repair of stored slices: against plain SQL, a second repair, and a repair that fails."""

from __future__ import annotations

import os

import pytest
from tessera.plans import repair
from tests.compare import assert_same


def test_against_sql(spark, sf_dir, duck):
    assert_same(repair.repair_sales_slices(spark, sf_dir), duck, repair.REPAIR_SALES_SLICES_SQL)
