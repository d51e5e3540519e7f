"""Surrogate keys, member dimensions and bridges."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.lists import split_items
from strata.operators.keys import assign_keys, dense_sequence
from strata.operators.members import bridge, member_dimension


def names(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def keyed(df):
    return {r["name"]: r["sk"] for r in df.collect()}


def test_successive_loads_keep_keys_and_number_new_names(spark):
    order = [F.col("name").asc()]
    first = assign_keys(names(spark, "B", "C", "D"), None, "name", "sk", order)
    assert keyed(first) == {"B": 1, "C": 2, "D": 3}
    second = assign_keys(names(spark, "B", "C"), first.select("name", "sk"), "name", "sk", order)
    assert keyed(second) == {"B": 1, "C": 2}
    third = assign_keys(names(spark, "A", "B", "C"), second.select("name", "sk"), "name", "sk",
                        order)
    assert keyed(third) == {"A": 3, "B": 1, "C": 2}


def test_keep_retired_never_reuses_a_key(spark):
    order = [F.col("name").asc()]
    first = assign_keys(names(spark, "B", "C", "D"), None, "name", "sk", order)
    second = assign_keys(names(spark, "B", "C"), first.select("name", "sk"), "name", "sk", order,
                         keep_retired=True)
    assert keyed(second) == {"B": 1, "C": 2, "D": 3}
    third = assign_keys(names(spark, "A", "B", "C"), second.select("name", "sk"), "name", "sk",
                        order, keep_retired=True)
    assert keyed(third) == {"A": 4, "B": 1, "C": 2, "D": 3}


def test_dense_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).cast("string").alias("k"))
    results = []
    for parts in (1, 3, 17):
        out = dense_sequence(df.repartition(parts), [F.col("k").asc()], "n", after=100,
                             num_partitions=parts)
        results.append(sorted((r["k"], r["n"]) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    numbers = [n for _, n in results[0]]
    assert sorted(numbers) == list(range(101, 5101))
    assert [k for k, _ in results[0]] == sorted(k for k, _ in results[0])


def test_member_dimension_and_bridge(spark):
    films = spark.createDataFrame([(1, "Bo, Al, Bo"), (2, "Al, "), (3, None)],
                                  "sk_film_release long, cast_members string")
    actors = member_dimension(films, "cast_members", "actor_name", "sk_actor")
    assert {r["actor_name"]: r["sk_actor"] for r in actors.collect()} == {"Al": 1, "Bo": 2}
    pairs = bridge(films, "sk_film_release", "cast_members", actors, "actor_name", "sk_actor")
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 1), (1, 2), (2, 1)]


def test_split_on_exact_delimiter_and_unicode_edges(spark):
    # made-up cast strings, with a tab and a no-break space around names
    df = spark.createDataFrame([("Sam Lee, Jr.",), ("a,b",), ("\tAnn , Bob  ,  ",)], "s string")
    got = [r[0] for r in df.select(split_items("s")).collect()]
    assert got == [["Sam Lee", "Jr."], ["a,b"], ["Ann", "Bob"]]


def test_known_names_keep_keys_and_new_names_follow_code_points(spark):
    previous = spark.createDataFrame([("Zed", 10), ("Émile", 4)], "actor_name string, sk_actor long")
    films = spark.createDataFrame([(1, "Zed, Émile, Ángel, Bea")], "sk long, cast_members string")
    actors = member_dimension(films, "cast_members", "actor_name", "sk_actor", previous)
    assert {r[0]: r[1] for r in actors.collect()} == {"Zed": 10, "Émile": 4, "Bea": 11,
                                                       "Ángel": 12}
