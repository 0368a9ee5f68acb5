"""Tests for behaviour at scale: data skew, broadcast limits, shuffle counts and fault recovery."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from citegraph import Corpus
from citegraph.graph.layout import open_graph
from citegraph.graph.walk import Walk
from citegraph.operators.joins import BROADCAST_SETTING, lookup_join
from citegraph.operators.normalise import with_peer_baselines
from citegraph.operators.ordering import with_global_position
from citegraph.runtime.checkpoints import materialise, get_checkpoint_folder
from citegraph.runtime.session import override_session_settings
from tests import worked_example as example
from tests.comparison import assert_rows
from tests.sessions import make_edges_df

FIXED_PARTITIONS_CONFIG = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return a DataFrame in which half of the rows share one key and a sixth have a null key."""
    return spark.range(0, 12_000, 1, 8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_distributes_hot_key_and_matches_regular_join(strained, how):
    skewed_df = make_skewed_df(strained)
    lookup_df = strained.range(6000).selectExpr("id DIV 2 AS key", "id AS value")
    with override_session_settings(strained, FIXED_PARTITIONS_CONFIG):
        joined_df = lookup_join(skewed_df, lookup_df, "key", how)
        assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
        assert get_max_partition_fraction(joined_df) < 0.15


def test_lookup_join_broadcasts_based_on_measured_size(spark, capsys):
    small_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"repeat('x', {size}) AS text")
        for size in (1, 10_000)
    )
    with override_session_settings(spark, {BROADCAST_SETTING: 10_000}):
        assert "BroadcastHashJoin" in get_query_plan(
            lookup_join(make_skewed_df(spark), small_df, "key", "left"), capsys
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            lookup_join(make_skewed_df(spark), large_df, "key", "left"), capsys
        )


@pytest.mark.parametrize(
    ("value", "content_bytes"),
    [
        ("named_struct('id', id, 'odd `name.x', xxhash64(id))", 24),
        ("named_struct('inner', named_struct('text', repeat('x', 100)))", 148),
        ("array_repeat(named_struct('id', id, 'share', id / 3), 10)", 320),
        ("CAST(NULL AS ARRAY<STRUCT<id: BIGINT>>)", 0),
        ("named_struct('same', id, 'SAME', id)", 4 * len("{0, 0}")),
    ],
)
def test_size_estimate_accounts_for_nested_fields(spark, value, content_bytes):
    assert (
        materialise(spark.range(1).selectExpr(f"{value} AS value")).size_in_bytes
        == 24 + content_bytes
    )


def test_global_position_distributes_tied_keys_across_partitions(spark):
    with override_session_settings(spark, FIXED_PARTITIONS_CONFIG):
        ordered_df = with_global_position(make_skewed_df(spark), ["key"]).frame
    assert get_max_partition_fraction(ordered_df) < 0.15
    rows = sorted(ordered_df.select("position", coalesce("key", lit(-1))).collect())
    assert [position for position, _ in rows] == list(range(12_000))
    assert [key for _, key in rows] == sorted(key for _, key in rows)


def test_skewed_dates_do_not_cause_partition_skew(strained, capsys):
    skewed_df = make_skewed_df(strained).selectExpr(
        "id",
        "date_add(DATE '2000-01-01', key::int) AS publication_date",
        "sqrt(id) AS x",
    )
    with override_session_settings(strained, FIXED_PARTITIONS_CONFIG):
        baselines = with_peer_baselines(skewed_df, {"peer": "x"})
        assert baselines.window_size > 6000
        assert (
            get_max_partition_fraction(baselines.rows.where("peer_z IS NOT NULL")) < 0.2
        )
        plan = get_query_plan(baselines.rows, capsys)
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
    )


def test_hub_edges_are_distributed_across_partitions(strained):
    edges = strained.range(12_000).selectExpr(
        "IF(id % 10 = 0, id, 0) AS source", "id + 1 AS target"
    )
    with open_graph(edges) as graph:
        messages = graph.forward.follow(graph.vertices.frame)
        assert messages.count() == 12_000
        assert get_max_partition_fraction(messages) < 0.6


def test_duplicate_edges_collapse_into_one_weighted_edge(strained):
    with open_graph(
        strained.range(12_000).selectExpr("1L AS source", "2L AS target")
    ) as graph:
        assert_rows(
            graph.forward.follow(graph.vertices.frame).select("copies", "share"),
            [(12_000, 1.0)],
        )


def test_edges_are_pruned_when_frontier_is_small(strained):
    with open_graph(
        strained.range(1000).selectExpr("id AS source", "id + 1 AS target")
    ) as graph:
        large_frontier, small_frontier = (
            graph.vertices.frame.where(f"id < {count}") for count in (900, 100)
        )
        assert graph.narrowed(graph.forward, large_frontier, 900) is graph.forward
        assert graph.narrowed(graph.forward, small_frontier, 100).regular.count() == 100


@pytest.mark.parametrize("laid_out_first", [False, True])
def test_edges_of_rejected_graphs_are_dropped(spark, laid_out_first):
    edges = spark.range(100).selectExpr(
        "id % 4 AS name", "id AS source", "id + 4 AS target"
    )
    with open_graph(edges, ["name"]) as graph:
        if laid_out_first:
            assert graph.forward.regular.count() == 100
        graph.leave_out(materialise(spark.range(3).toDF("name")))
        assert (graph.forward.regular.count(), graph.vertices.rows) == (25, 26)


def test_message_passing_step_uses_one_shuffle(spark, capsys):
    with open_graph(make_edges_df(spark, example.EDGES)) as graph:
        state = graph.vertices.frame
        messages = (
            graph.forward.follow(state)
            .union(graph.backward.follow(state))
            .select("neighbour", "share")
        )
        plan = get_query_plan(
            state.selectExpr("id", "0D AS share")
            .union(messages)
            .groupBy("id")
            .sum("share"),
            capsys,
        )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    corpus = Corpus.read(spark, small_tables)
    corpus.articles.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(publication_type,article)" in plan
    assert (
        "ReadSchema: struct<id:string,publication_date:string,publication_type:string>"
        in plan
    )
    assert "ReadSchema: struct<pub_id:string,cited_id:string>" in get_query_plan(
        corpus.edges, capsys
    )


def test_ranking_recovers_from_executor_loss(spark):
    def simulate_executor_loss():
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    with open_graph(make_edges_df(spark, example.EDGES)) as graph:
        walk = Walk(graph, [0.5])
        *_, intermediate_state = walk.run(
            walk.start_everywhere(), epsilon=1e-13, max_steps=2
        )
        simulate_executor_loss()
        *_, final_state = walk.run(intermediate_state, epsilon=1e-13, max_steps=6)
        simulate_executor_loss()
        assert_rows(walk.scores(final_state), example.SCORES)


def test_checkpoints_use_configured_directory(spark):
    materialised = materialise(spark.range(10), total="sum(id)")
    assert (materialised.rows, materialised.totals) == (10, {"total": 45})
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_folder(spark)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
