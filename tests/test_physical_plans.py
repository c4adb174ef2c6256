"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from plylake.models import strength
from plylake.operators import parsing, replay, samples
from plylake.relational import skew_aware_lookup
from plylake.scratch import ScratchDir
from plylake.sources.tables import load, repartition_if_small
from tests.support import table


@pytest.fixture
def plan(capsys, settings):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's plan."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "1000")

    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def shuffled_columns(formatted_plan: str) -> list[list[str]]:
    """Return the input column names of each shuffle in the plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def test_parsing_avoids_shuffles_and_python_udfs_and_extracts_headers_once(
    spark, small_dir, plan
):
    raw_games = parsing.split_games(load(spark, small_dir, "bronze_files"))
    physical_plan = plan(parsing.parse_games(raw_games))
    assert not re.search("Exchange|Python|Arrow", physical_plan)
    assert physical_plan.count("regexp_extract(raw_text") == 1


def test_tags_are_pruned_before_chunk_shuffle(spark, small_dir, plan):
    with ScratchDir(spark, "test") as scratch:
        samples_df = samples.build_chunked_samples(
            load(spark, small_dir, "silver_games"), scratch
        )
        shuffled = sum(shuffled_columns(plan(samples_df, "formatted")), [])
        assert "main_line" in shuffled and not {"full_pgn", "raw_text", "tags"} & set(
            shuffled
        )
        assert plan(samples_df).count("regexp_extract(raw_text") == 1


def test_lookup_distributes_hot_key_across_partitions(spark, plan, settings):
    settings("spark.sql.adaptive.enabled", "false")
    plies = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS position")
    lookup_df = plies.where("position < 15000").groupBy("position").count()
    joined_df = skew_aware_lookup(
        plies, lookup_df, ["position"], "count", broadcast_rows=5
    )
    sizes = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    assert max(size for _, size, _ in sizes) < 1.2 * 30_000 / 8
    assert sum(matches for *_, matches in sizes) == 20_000


@pytest.mark.parametrize(("busy", "other"), [("first", "second"), ("second", "first")])
def test_salting_distributes_skewed_player_pairs(spark, plan, settings, busy, other):
    settings("spark.sql.adaptive.enabled", "false")
    pairs = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, -1, id) AS {busy}", f"id AS {other}"
    )
    appearances = pairs.selectExpr("explode(array(first, second)) AS player")
    players = appearances.groupBy("player").agg(F.count("*").alias("games"))
    joined_df = strength._join_both_players(
        strength._with_salts(pairs, players), players, "games"
    )
    sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 1.5 * 90_000 / 8
    assert (
        joined_df.groupBy(busy, f"{busy}_salt").count().agg(F.max("count")).first()[0]
        < 1200
    )


def test_table_with_one_file_per_core_is_not_repartitioned(spark, tmp_path, plan):
    spark.range(1000).write.parquet(str(tmp_path / "table"))
    assert "Exchange" not in plan(
        repartition_if_small(spark.read.parquet(str(tmp_path / "table")))
    )
