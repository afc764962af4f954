import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import exact_ratio
from basketloom.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from basketloom.operators.partitions import with_row_number, with_running_total
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.shops import SLUGS, make_df


@pytest.fixture(scope="module")
def lopsided_facts(strained):
    """Return a skewed fact table where half the rows are identical and a tenth have a null join key."""
    value_col = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 > 1, F.col("id"))
    return strained.range(0, 3000, numPartitions=30).select(
        (value_col % 97).alias("key"), value_col.alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, lopsided_facts, how):
    lookup_df = make_df(
        strained,
        [(key, "a") for key in range(60)] + [(0, "b"), (None, "c")],
        "key long, label string",
    )
    assert_rows_equal(
        Lookup(lookup_df, "key").join(lopsided_facts, how),
        collect_rows(lopsided_facts.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(strained, lopsided_facts):
    joined_df = Lookup(strained.range(97).toDF("key"), "key").join(lopsided_facts)
    joined_pdf = (
        joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert joined_pdf[joined_pdf.key == 0].task.nunique() >= 3
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 2


@pytest.mark.parametrize("width, is_broadcast", [(1, True), (1000, False)])
def test_lookup_is_broadcast_only_below_size_limit(spark, width, is_broadcast):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "20000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(100).withColumn(
        "words", F.array_repeat(F.col("id").cast("string"), width)
    )
    assert (
        "BroadcastHashJoin [id"
        in get_physical_plan(Lookup(lookup_df, "id").join(session.range(500)))
    ) == is_broadcast


def test_row_numbers_and_running_totals_continue_across_partitions(either_session):
    words = sorted(f"{slug}{i}" for slug in SLUGS for i in range(9))
    words_df = make_df(
        either_session,
        [(word, len(word)) for word in words],
        "word string, length long",
    ).repartition(4)
    assert_rows_equal(
        with_row_number(words_df, "n", "word").drop("length"),
        [(word, n) for n, word in enumerate(words, 1)],
    )
    expected_totals = [(word, len("".join(words[:n]))) for n, word in enumerate(words)]
    assert_rows_equal(
        with_running_total(words_df, "before", "length", "word").drop("length"),
        expected_totals,
    )


def test_exact_ratio_matches_fraction_for_large_operands(spark):
    rng = random.Random(5)
    rows = [tuple(rng.randrange(10**9, 10**13) for _ in range(4)) for _ in range(200)]
    rows += [(n, 7 * 10**12, n, 3 * 10**11) for n, *_ in rows]
    a, b, c, d = map(F.col, "abcd")
    ratios_df = make_df(spark, rows, "a long, b long, c long, d long").select(
        "*", exact_ratio([a, b], [c, d])
    )
    assert all(
        ratio == float(Fraction(w * x, y * z))
        for w, x, y, z, ratio in collect_rows(ratios_df)
    )
