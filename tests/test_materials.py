import random

import pytest
from helpers import data_dir, duck_rows

from recordbridge.operators.materials import on_circles, required_materials
from recordbridge.plans import materials as P


@pytest.mark.parametrize("seed", range(3))
def test_circles_against_plain_walks(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(36)] + [(40, 41), (41, 42), (42, 40), (42, 43), (43, 44), (44, 43), (50, 50)]
    reach = {(a, b) for a, b in edges}
    while len(reach) != len(reach := reach | {(a, d) for a, b in reach for c, d in edges if b == c}):
        pass
    found = [r.id for r in on_circles(spark.createDataFrame(edges, "src long, dst long")).collect()]
    assert sorted(found) == sorted({a for a, b in reach if a == b})


def test_materials_of_nested_bills(spark):
    # Product 1 is two of product 2 and one of 3; product 2 is three of 3 and one of 4; 4 contains itself.
    recipes = spark.createDataFrame([(10, 2, 2.0), (10, 3, 1.0), (20, 3, 3.0), (20, 4, 1.0), (40, 4, 1.0)], "bill_id long, product_id long, per_unit double")
    own = spark.createDataFrame([(1, 10), (2, 20), (4, 40)], "product_id long, bill_id long")
    orders = spark.createDataFrame([(10, 5.0), (20, 1.0), (None, 9.0), (77, 9.0)], "bill_id long, quantity double")
    assert {tuple(r) for r in required_materials(orders, own, recipes).collect()} == {(3, 38.0), (4, 11.0)}
    assert required_materials(orders.limit(0), own, recipes).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_requirements_match_sql(spark, scale):
    columns, rows = duck_rows(data_dir(scale), P.MATERIAL_REQUIREMENTS_SQL)
    found = P.material_requirements(spark, data_dir(scale))
    assert found.columns == columns
    found = {r[0]: (r[1], r[2]) for r in found.collect()}
    assert found.keys() == {r[0] for r in rows} and len(found) == len(rows)
    for product, required, on_hand in rows:
        assert found[product] == (pytest.approx(required), on_hand)
