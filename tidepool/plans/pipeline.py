"""YAML-defined SQL pipelines.

A pipeline file holds ``tasks``, each with ordered ``steps`` (a file may also
hold ``steps`` directly).  A step has a ``name`` and either ``query`` (SQL
text) or ``query_file`` (a path relative to the YAML file).  A step with
``output: {dataset, table, zone, groups}`` writes a lake table (``mode``
``overwrite`` by default, or ``append``); a step without becomes a temporary
view under its name.  Steps run in written order and the run stops at the
first failing step.  A project is a folder of pipeline files, run in sorted
relative-path order after checking that every named query file exists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidepool import fs
from tidepool.lake import Lake

try:
    import yaml
except ImportError:  # PyYAML is optional; pipelines may be given as dicts
    yaml = None

REPORT_SCHEMA = ("pipeline STRING, task STRING, step STRING, kind STRING, target STRING, "
                 "rows BIGINT, status STRING, error STRING")


class PipelineError(RuntimeError):
    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


@dataclass
class Step:
    task: str
    name: str
    sql: str
    output: dict | None = None
    mode: str = "overwrite"


@dataclass
class Pipeline:
    name: str
    steps: list[Step] = field(default_factory=list)


def parse_text(text: str) -> dict:
    if yaml is None:
        raise RuntimeError("PyYAML is needed to read pipeline files")
    return yaml.safe_load(text) or {}


def query_files(spec: dict) -> list[str]:
    out = []
    for task in spec.get("tasks") or [{"name": "main", "steps": spec.get("steps") or []}]:
        for step in task.get("steps") or []:
            if step.get("query_file"):
                out.append(step["query_file"])
    return out


def load(spec: dict, name: str, read_file) -> Pipeline:
    """Build a pipeline from its parsed YAML; ``read_file(rel)`` returns the
    text of a query file."""
    tasks = spec.get("tasks")
    if tasks is None:
        tasks = [{"name": name, "steps": spec.get("steps") or []}]
    pipe = Pipeline(name)
    for t_i, task in enumerate(tasks):
        tname = task.get("name") or f"task_{t_i}"
        if "steps" not in task:
            raise ValueError(f"task {tname} has no steps")
        for s_i, step in enumerate(task["steps"]):
            sname = step.get("name") or f"step_{s_i}"
            if step.get("query") is not None:
                sql = step["query"]
            elif step.get("query_file"):
                sql = read_file(step["query_file"])
            else:
                raise ValueError(f"step {tname}.{sname} has neither query nor query_file")
            mode = step.get("mode", "overwrite")
            if mode not in ("overwrite", "append"):
                raise ValueError(f"step {tname}.{sname}: mode must be overwrite or append")
            pipe.steps.append(Step(tname, sname, sql, step.get("output"), mode))
    return pipe


def run(lake: Lake, pipe: Pipeline, raise_on_error: bool = True) -> list[tuple]:
    """Run the steps in order; returns one report row per step run."""
    spark = lake.spark
    report = []
    for step in pipe.steps:
        target = None
        try:
            df = spark.sql(step.sql)
            if step.output:
                out = step.output
                target = lake.name(out["dataset"], out["table"], out.get("groups"))
                # row counts come from the written files' footers, not a second pass over the data
                before = (spark.table(target).count()
                          if step.mode == "append" and lake.exists(out["dataset"], out["table"], out.get("groups"))
                          else 0)
                lake.write_table(df, out["dataset"], out["table"], out.get("groups"), mode=step.mode,
                                 zone=out.get("zone"), details=out.get("details"))
                rows = spark.table(target).count() - before
                report.append((pipe.name, step.task, step.name, "table", target, rows, "ok", None))
            else:
                df.createOrReplaceTempView(step.name)
                report.append((pipe.name, step.task, step.name, "view", step.name, None, "ok", None))
        except Exception as exc:  # stop at the first failing step and say which
            msg = str(exc).split("\n")[0][:500]
            if "UNSUPPORTED_OVERWRITE" in msg:
                msg = f"step overwrites a table it reads: {target}"
            report.append((pipe.name, step.task, step.name, "table" if step.output else "view",
                           target or step.name, None, "failed", msg))
            if raise_on_error:
                raise PipelineError(f"{pipe.name}: step {step.task}.{step.name} failed: {msg}", report) from exc
            break
    return report


def report_frame(spark: SparkSession, report: list) -> DataFrame:
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _dir(path: str) -> str:
    return path.rsplit("/", 1)[0] if "/" in path else "."


def run_pipeline_file(lake: Lake, path: str, raise_on_error: bool = False) -> DataFrame:
    """Run one YAML pipeline file and return its step report."""
    spark = lake.spark
    spec = parse_text(fs.read_text(spark, path))
    base = _dir(path)
    name = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
    pipe = load(spec, name, lambda rel: fs.read_text(spark, f"{base}/{rel}"))
    return report_frame(spark, run(lake, pipe, raise_on_error))


def run_project(lake: Lake, folder: str) -> DataFrame:
    """Run every pipeline file under ``folder`` in sorted relative-path order,
    after checking that all named query files exist.  Returns the tables
    written with their row counts."""
    spark = lake.spark
    root = fs.qualify(spark, folder).rstrip("/") + "/"
    files = [p for p in fs.list_files(spark, folder) if p.endswith((".yml", ".yaml"))]
    files = sorted(files, key=lambda p: p[len(root):] if p.startswith(root) else p)
    specs = []
    missing = []
    for p in files:
        spec = parse_text(fs.read_text(spark, p))
        for rel in query_files(spec):
            if not fs.exists(spark, f"{_dir(p)}/{rel}"):
                missing.append(f"{p[len(root):]}: {rel}")
        specs.append((p, spec))
    if missing:
        raise FileNotFoundError("missing query files: " + ", ".join(missing))
    report = []
    for p, spec in specs:
        name = p[len(root):].rsplit(".", 1)[0]
        pipe = load(spec, name, lambda rel, base=_dir(p): fs.read_text(spark, f"{base}/{rel}"))
        report.extend(run(lake, pipe, raise_on_error=True))
    return report_frame(spark, [r for r in report if r[3] == "table"])
