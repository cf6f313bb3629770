import pytest

from tidepool import fs
from tidepool.lake import Lake
from tidepool.plans import pipeline

STEPS = """
tasks:
  - name: t
    steps:
      - name: base
        query: SELECT id, id % 3 AS g FROM range(30)
      - name: agg
        query_file: sql/agg.sql
        output: {dataset: marts, table: by_group, zone: derived}
"""


def test_steps_views_tables_and_cte_equivalence(spark, scratch):
    lake = Lake(spark, scratch, catalog_prefix="tpipe")
    fs.write_text(spark, f"{scratch}/p/one.yml", STEPS)
    fs.write_text(spark, f"{scratch}/p/sql/agg.sql", "SELECT g, count(*) AS n FROM base GROUP BY g")
    report = pipeline.run_pipeline_file(lake, f"{scratch}/p/one.yml").collect()
    assert [(r.step, r.kind, r.status) for r in report] == [("base", "view", "ok"), ("agg", "table", "ok")]
    assert report[1].rows == 3
    got = sorted(tuple(r) for r in lake.read("marts", "by_group").collect())
    want = sorted(tuple(r) for r in spark.sql(
        "WITH base AS (SELECT id, id % 3 AS g FROM range(30)) SELECT g, count(*) AS n FROM base GROUP BY g").collect())
    assert got == want


def test_stops_at_first_failure(spark, scratch):
    lake = Lake(spark, scratch, catalog_prefix="tfail")
    spec = {"steps": [{"name": "a", "query": "SELECT 1 AS x"}, {"name": "b", "query": "SELECT * FROM missing_view"},
                      {"name": "c", "query": "SELECT 2", "output": {"dataset": "d", "table": "never"}}]}
    pipe = pipeline.load(spec, "p", lambda rel: "")
    report = pipeline.run(lake, pipe, raise_on_error=False)
    assert [(r[2], r[6]) for r in report] == [("a", "ok"), ("b", "failed")]
    assert not lake.exists("d", "never")
    with pytest.raises(pipeline.PipelineError):
        pipeline.run(lake, pipe)


def test_project_checks_query_files_then_runs_in_path_order(spark, scratch):
    lake = Lake(spark, scratch, catalog_prefix="tproj")
    fs.write_text(spark, f"{scratch}/proj/b.yml", "steps:\n  - name: s\n    query_file: nope.sql\n")
    with pytest.raises(FileNotFoundError):
        pipeline.run_project(lake, f"{scratch}/proj")
    fs.write_text(spark, f"{scratch}/proj/nope.sql", f"SELECT * FROM {lake.name('d', 'first')}")
    fs.write_text(spark, f"{scratch}/proj/a.yml",
                  "steps:\n  - name: s\n    query: SELECT 1 AS x\n    output: {dataset: d, table: first}\n")
    fs.write_text(spark, f"{scratch}/proj/b.yml",
                  "steps:\n  - name: s\n    query_file: nope.sql\n    output: {dataset: d, table: second}\n")
    report = pipeline.run_project(lake, f"{scratch}/proj").collect()
    assert [(r.pipeline, r.rows) for r in report] == [("a", 1), ("b", 1)]
