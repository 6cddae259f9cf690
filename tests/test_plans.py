"""Physical plans: where the shuffles are, what reaches the scan, no single-partition windows."""

import re
from imgtune.plans import evaluation
from imgtune.sources import checkpoints as ck
from imgtune.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_shuffles_once_by_path(spark, small):
    scored = evaluation.score_images(spark, small)
    text = plan(scored)
    exchanges = re.findall(r"Exchange (\w+)", text)
    assert exchanges == ["hashpartitioning"], exchanges
    assert "hashpartitioning(path" in text
    assert text.count("MapInArrow") == 2  # decode, then the network, in the same stage


def test_metrics_merge_partial_aggregates(spark, small):
    text = plan(evaluation.top_k_accuracy(spark, small))
    assert "partial_count" in text and "SinglePartition" in text
    assert text.index("SinglePartition") < text.index("MapInArrow")  # only counts cross it


def test_snapshot_filters_reach_the_scan(spark, small):
    rows = ck.snapshot_rows(read_table(spark, small, "snapshots"), "r1", 5)
    text = plan(rows)
    assert "PushedFilters: [IsNotNull(run), IsNotNull(iteration), IsNotNull(kind), EqualTo(run,r1)" in text
    assert "ReadSchema: struct<run:string,iteration:bigint,kind:string,layer:string,unit:int," in text
