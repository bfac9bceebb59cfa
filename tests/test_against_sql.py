"""Each job against its SQL statement, on the sf0.01 tables and on the odd copy of them."""

import os

import pytest
from tabulon.plans import feeds as f
from tabulon.sources.tables import read_table

from .compare import check, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("block", [1, 3, 64])
def test_late_changes_across_small_blocks(spark, root, block):
    """Tiny change-number blocks make most running maxima cross block boundaries."""
    got = f.late_changes(read_table(spark, root, "orders_changes"), "order_id", block=block)
    check(got, duck(root), f.ORDERS_LATE_CHANGES_SQL, False)
