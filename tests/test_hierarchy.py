import random

import pytest
from helpers import assert_same_rows, data_dir

from recordbridge.operators.hierarchy import hierarchy_levels
from recordbridge.plans import migration as P


def plain(parents: dict) -> set:
    found = set()
    for i in parents:
        seen, at = [i], i
        while parents.get(at) in parents and parents[at] not in seen:
            at = parents[at]
            seen.append(at)
        if parents.get(at) not in parents:
            found.add((i, len(seen) - 1, at, "ok"))
        else:
            found.add((i, None, None, "cycle" if parents[at] == i else "blocked"))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_levels_against_plain_walk(spark, seed):
    rng = random.Random(seed)
    parents = {i: rng.choice([None, i, 999, *range(40), *range(40)]) if seed else i - 1 for i in range(40)}
    rows = spark.createDataFrame([(i, p, "x") for i, p in parents.items()], "id long, parent_id long, up string")
    assert {tuple(r) for r in hierarchy_levels(rows, "parent_id").collect()} == plain(parents)


def test_long_chain(spark):
    rows = spark.range(100_000).selectExpr("id", "id - 1 as parent_id")
    assert hierarchy_levels(rows, "parent_id").where("level = id and root_id = 0 and status = 'ok'").count() == 100_000


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_partners_match_sql(spark, scale):
    assert_same_rows(P.migrate_hierarchy(spark, data_dir(scale)), data_dir(scale), P.MIGRATE_HIERARCHY_SQL)
