"""How streamed clicks meet their sites."""

from vlepulse.schemas import raw_schema
from vlepulse.streaming import jobs, keyed_log


def test_clicks_of_many_sites_are_not_sorted(spark, tmp_path, monkeypatch):
    # Made-up clicks on one busy site, and one on an unknown site.
    clicks = [("AAA", "2013J", i, 1, i % 90, 1) for i in range(500)] + [("AAA", "2013J", 1, 9, 3, 2)]
    columns = "code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, date INT, sum_click INT"
    spark.createDataFrame(clicks, columns).select(*raw_schema("student_vle").names).write.parquet(f"{tmp_path}/in")
    sites = spark.createDataFrame([(i, "AAA", "2013J", "quiz") for i in range(1, 5)],
                                  "id_site BIGINT, code_module STRING, code_presentation STRING, activity_type STRING")
    plans, write = [], keyed_log.write_batch

    def watched(df, path, batch_id):
        write(df, path, batch_id)
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(keyed_log, "write_batch", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.ingest_clicks(spark, f"{tmp_path}/in", sites, f"{tmp_path}/out", f"{tmp_path}/checkpoint", 100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans and all("ShuffledHashJoin" in plan for plan in plans)
    assert jobs.ingested(spark, f"{tmp_path}/out").count() == 500
    assert jobs.ingested(spark, f"{tmp_path}/out", "quarantine").count() == 1
