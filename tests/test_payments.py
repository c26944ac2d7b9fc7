"""Payment mix against SQL on clean and dirty tables."""

from __future__ import annotations

import pytest

from orderlens import runners
from orderlens.plans.payments import PAYMENT_MIX_SQL
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payment_mix(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert assert_same_rows(runners.payment_mix(spark, source), source, PAYMENT_MIX_SQL) > 100
