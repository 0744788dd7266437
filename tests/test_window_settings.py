"""Many window settings in one job give what each gives alone."""

from __future__ import annotations

import random

import pytest

from tests.builders import ticks
from tickmove.operators import movement
from tickmove.spec import Hopping

SCHEMA = "spec_id bigint, size_s int, advance_s int"


@pytest.fixture(scope="module")
def valid(spark):
    rng = random.Random(11)
    return ticks(spark, [(rng.choice("ab"), rng.randrange(4000) / 4, rng.randrange(100)) for _ in range(60)])


def test_each_setting_alone(spark, valid):
    settings = {1: (600, 60), 2: (10, 1), 3: (100, 30), 4: (7, 7), 5: (600, 60), 6: (90, 40), 7: (3600, 3600), 8: (25, 10)}
    got = movement.price_difference_by_spec(valid, spark.createDataFrame([(k, *v) for k, v in settings.items()], SCHEMA)).collect()
    for spec_id, setting in settings.items():
        want = movement.price_difference(valid, Hopping(*setting)).collect()
        assert sorted(tuple(r)[1:] for r in got if r.spec_id == spec_id) == sorted(map(tuple, want))


@pytest.mark.parametrize("number", [0, 1001])
def test_any_number_of_settings(spark, valid, number):
    specs = spark.createDataFrame([(i, 60 + i % 7, 20) for i in range(number)], SCHEMA)
    assert movement.price_difference_by_spec(valid, specs).select("spec_id").distinct().count() == number
