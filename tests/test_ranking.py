import random

from pyspark.sql import functions as F

from recordbridge.operators.ranking import row_number_in_group, running_sum


def test_running_sum_matches_a_loop(spark):
    rnd = random.Random(5)
    # One group holds most rows, so it spans several range partitions; one group key is null.
    rows = [(i, "hot" if i % 3 else rnd.choice(["a", "b", None]), rnd.randint(0, 4)) for i in range(600)]
    df = spark.createDataFrame(rows, "id bigint, g string, v bigint")
    # A low bound sends the crowded group through the sliced path; the others use a plain window.
    got = {r.id: (r.total, r.rn) for r in row_number_in_group(
        running_sum(df, ["g"], ["id"], F.col("v"), "total", partitions=7, hot_rows=100), ["g"], ["id"], "rn", partitions=5, hot_rows=50
    ).collect()}
    want, sums, counts = {}, {}, {}
    for i, g, v in sorted(rows):
        sums[g] = sums.get(g, 0) + v
        counts[g] = counts.get(g, 0) + 1
        want[i] = (sums[g], counts[g])
    assert got == want


def test_running_sum_with_ties_and_two_keys(spark):
    rows = [(1, 1, "x", 5, 1), (2, 1, "x", 5, 1), (3, 1, "x", 7, 0), (4, 2, "x", 5, 1), (5, 1, "y", 1, 1)]
    df = spark.createDataFrame(rows, "id bigint, j bigint, b string, k bigint, gap int")
    for hot_rows in (1, 1000):
        got = {r.id: r.below for r in running_sum(df, ["j", "b"], ["k", "gap"], F.col("gap"), "below", partitions=3, hot_rows=hot_rows).collect()}
        # Rows 1 and 2 tie on (k, gap); row 3 sees both gaps below it.
        assert got[3] == 2 and got[4] == 1 and got[5] == 1 and sorted([got[1], got[2]]) == [1, 2]


def test_plain_and_sliced_paths_agree(spark):
    rows = [(i, i % 4 if i % 5 else None, (i * 7) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, v bigint")
    plain = {r.id: r.t for r in running_sum(df, ["g"], ["id"], F.col("v"), "t").collect()}
    sliced = {r.id: r.t for r in running_sum(df, ["g"], ["id"], F.col("v"), "t", partitions=6, hot_rows=1).collect()}
    assert plain == sliced


def test_running_sum_on_random_groups(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows = st.lists(st.tuples(st.sampled_from(["p", "q", None]), st.integers(-3, 5)), min_size=1, max_size=60)

    @settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows, st.integers(1, 80), st.integers(1, 9))
    def check(data, hot_rows, partitions):
        table = [(i, g, v) for i, (g, v) in enumerate(data)]
        df = spark.createDataFrame(table, "id bigint, g string, v bigint")
        got = {r.id: r.t for r in running_sum(df, ["g"], ["id"], F.col("v"), "t", partitions=partitions, hot_rows=hot_rows).collect()}
        want, sums = {}, {}
        for i, g, v in table:
            sums[g] = sums.get(g, 0) + v
            want[i] = sums[g]
        assert got == want

    check()
