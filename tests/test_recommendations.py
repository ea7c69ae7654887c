"""Related craftsmen against a comparison of all pairs, with and without customers of many craftsmen."""

import random
import re

import pytest

from starmart.plans.recommendations import related_craftsmen
from starmart.plans.warehouse import Warehouse


@pytest.mark.parametrize("wide", [3, 100])
def test_related_craftsmen_equal_a_comparison_of_all_pairs(spark, wide):
    rng = random.Random(4)
    # Customers 0 to 4 order from many craftsmen, the others from few.
    orders = [(m, rng.randrange(5)) for m in range(60) for _ in range(rng.randint(0, 3))]
    orders += [(rng.randrange(60), rng.randrange(5, 60)) for _ in range(90)]
    names = {m: (f"name {m % 7}", f"{m}@example.com") for m in range(61)}
    customers = {m: {c for n, c in orders if n == m} for m in names}
    expected = []
    for m, mine in customers.items():
        rated = [(-len(mine & theirs) / len(mine | theirs), -len(mine & theirs), *names[o]) for o, theirs in customers.items() if o != m and mine & theirs]
        expected += [(*names[m], i + 1, name, email, -n, -s) for i, (s, n, name, email) in enumerate(sorted(rated)[:10])]
    fact = spark.createDataFrame(orders, "craftsman_id long, customer_id long")
    members = spark.createDataFrame([(m, *n) for m, n in names.items()], "craftsman_id long, craftsman_name string, craftsman_email string")
    found = related_craftsmen(Warehouse(members, None, None, fact), wide=wide)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert related_craftsmen(Warehouse(members, None, None, fact.limit(0))).count() == 0


def test_a_pair_of_craftsmen_is_dealt_and_compared_once(spark, capsys):
    fact = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "craftsman_id long, customer_id long")
    members = spark.createDataFrame([(m, "a", f"{m}@example.com") for m in (1, 2, 3)], "craftsman_id long, craftsman_name string, craftsman_email string")
    found = related_craftsmen(Warehouse(members, None, None, fact))
    found.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"Arguments: hashpartitioning\(craftsman_id#\w+, related_id#", plan)) == 1
    assert re.search(r"craftsman_id#\w+ < craftsman_id#|craftsman_id#\w+ < related_id#", plan)
    assert found.count() == 6
