"""Physical plans: JVM-only relational jobs, no cross joins, pruning and pushdown."""

import pytest

from brindle.operators import aggregates as agg
from brindle.plans import cereal, classifier, ingest, registry
from brindle.sources import tables

# Row-at-a-time Python and cross joins are never wanted; Arrow-batched
# Python is allowed only where the network is scored.
FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "NestedLoopJoin")
SCORING = {"predict_all_rows", "fixed_weight_metrics"}

JOBS = [registry.registry_profile, registry.owner_counts_attached, registry.pure_breed_shares,
        registry.all_breed_shares, registry.profile_by_snapshot, registry.snapshot_changes,
        registry.late_row_impact, ingest.registry_csv_na_tokens, ingest.registry_current,
        ingest.validated_registry, classifier.label_codes, classifier.exact_split_sides,
        classifier.predict_all_rows, classifier.fixed_weight_metrics, cereal.nutrition_summary_approx,
        cereal.rating_regression]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cross_join(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not [w for w in FORBIDDEN if w in plan]
    if job.__name__ not in SCORING:
        assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_projection_and_filter_reach_the_scan(spark, sf0001):
    sel = registry.selected_columns(spark, sf0001)
    sel.collect()
    text = sel._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<owner_id:bigint,breed1:string,breed2:string,dog_sex:string>" in text
    flt = registry.first_and_last_snapshot_pairs(spark, sf0001)
    text = flt._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in text


def test_cold_join_is_keyed_on_owner_and_salt(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = tables.registry(spark, sf0001).select("entry_id", "owner_id")
        out = agg.attach_group_count(df, "owner_id", "n", min_hot_rows=10)
        text = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [_jk" in text
        hot = out.where("owner_id = 1000001").selectExpr("spark_partition_id() AS p").distinct().count()
        assert hot > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_aligning_bucketed_rows_moves_nothing(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = classifier.aligned_codes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_only_numbers_travel_to_the_scoring(spark, sf0001):
    for job in (classifier.fixed_weight_metrics, classifier.confusion, classifier.softmax_probs):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        scoring = next(line for line in plan.splitlines() if "MapInArrow" in line)
        assert "_code" in plan and "breed1#" not in scoring and "owner_age_band" not in scoring
