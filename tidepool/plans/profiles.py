"""Customer profiles: snapshots, identity resolution, golden records,
history and the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.columns import epoch_micros, norm_country, norm_email, strip_ws
from tidepool.lake import Lake
from tidepool.operators.components import connected_components
from tidepool.operators.keyed import KeyedTable, first_per_key
from tidepool.sources import given, snapshots

RECORD = ["source", "source_key"]
COMPARED = ["customer_id", "email", "phone", "first_name", "last_name", "birth_date", "country", "city",
            "loyalty_tier", "marketing_opt_in", "attributes"]
TRACKED = ["email", "phone", "city", "loyalty_tier", "marketing_opt_in"]
IMAGE = ["email", "phone", "first_name", "last_name", "city", "loyalty_tier", "marketing_opt_in"]
SOURCE_PRIORITY = ["shop", "crm", "loyalty"]
PLACEHOLDER_BIRTH_DATE = "1900-01-01"
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]*\.[^@\s]*$"


def latest_rows(profiles: DataFrame) -> DataFrame:
    return snapshots.latest(profiles)


def representative(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per record (and extra keys): the one with the greatest record_id."""
    return first_per_key(df, RECORD + (extra_keys or []), [F.col("record_id").desc()])


# -- identity and golden records --------------------------------------------
def identity_resolution(latest: DataFrame) -> DataFrame:
    node = F.concat(F.col("source"), F.lit(":"), F.col("source_key"))
    recs = latest.select(*RECORD, node.alias("node"), "customer_id",
                         norm_email("email").alias("_email"))
    by_customer = recs.where(F.col("customer_id").isNotNull()).select(
        "node", F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("key"))
    by_email = recs.where(F.col("_email").isNotNull()).select(
        "node", F.concat(F.lit("e:"), F.col("_email")).alias("key"))
    comps = connected_components(by_customer.unionByName(by_email), "node", "key")
    nodes = recs.select(*RECORD, "node").distinct()
    persons = nodes.join(comps, "node", "left").withColumn(
        "person_key", F.coalesce(F.col("component"), F.col("node")))
    sizes = persons.groupBy("person_key").agg(F.count(F.lit(1)).alias("component_size"))
    return persons.join(sizes, "person_key").select(*RECORD, "person_key", "component_size")


def _priority(source: Column) -> Column:
    expr = F.lit(len(SOURCE_PRIORITY))
    for i, s in reversed(list(enumerate(SOURCE_PRIORITY))):
        expr = F.when(source == s, F.lit(i)).otherwise(expr)
    return expr


def _first_non_null(value: Column) -> Column:
    order = F.struct(F.col("_prio"), F.col("_neg_upd"), F.col("_neg_rid"), value.alias("v"))
    return F.min(F.when(value.isNotNull(), order)).getField("v")


def golden_profile(latest: DataFrame, persons: DataFrame) -> DataFrame:
    rows = latest.join(persons.select(*RECORD, "person_key"), RECORD).select(
        "*", _priority(F.col("source")).alias("_prio"), (-epoch_micros("updated_at")).alias("_neg_upd"),
        (-F.col("record_id")).alias("_neg_rid"))
    birth = F.when(F.col("birth_date") != F.lit(PLACEHOLDER_BIRTH_DATE).cast("date"), F.col("birth_date"))
    return rows.groupBy("person_key").agg(
        F.min("customer_id").alias("customer_id"),
        _first_non_null(norm_email("email")).alias("email"),
        _first_non_null(F.col("phone")).alias("phone"),
        _first_non_null(F.col("first_name")).alias("first_name"),
        _first_non_null(F.col("last_name")).alias("last_name"),
        _first_non_null(birth).alias("birth_date"),
        _first_non_null(norm_country("country")).alias("country"),
        _first_non_null(F.col("city")).alias("city"),
        _first_non_null(F.col("marketing_opt_in")).alias("marketing_opt_in"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.countDistinct(*RECORD).alias("records"))


def marketing_audience(golden: DataFrame) -> DataFrame:
    opted = golden.where(F.col("marketing_opt_in") & F.col("email").isNotNull())
    return opted.groupBy("email").agg(F.count(F.lit(1)).alias("persons"),
                                      F.min("customer_id").alias("customer_id"))


def profile_quality_report(latest: DataFrame) -> DataFrame:
    email = strip_ws("email")
    missing = F.col("email").isNull() | (email == "")
    return latest.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_key").alias("records"),
        (F.count(F.lit(1)) - F.countDistinct("source_key")).alias("repeated_rows"),
        F.count(F.when(missing, 1)).alias("email_missing"),
        F.count(F.when(~missing & ~email.rlike(EMAIL_SHAPE), 1)).alias("email_invalid"),
        F.count(F.when(F.col("phone").isNull(), 1)).alias("phone_missing"),
        F.count(F.when(F.col("birth_date") == F.lit(PLACEHOLDER_BIRTH_DATE).cast("date"), 1)).alias("birth_placeholder"),
        F.count(F.when(F.col("birth_date").isNull(), 1)).alias("birth_missing"),
        F.count(F.when(F.col("country") != F.upper("country"), 1)).alias("country_not_upper"))


# -- snapshots over time -----------------------------------------------------
def _snapshot_index(profiles: DataFrame) -> DataFrame:
    """Distinct snapshots numbered 1..n in order: one row per weekly extract."""
    snaps = profiles.select("snapshot").distinct()
    return snaps.withColumn("_idx", F.row_number().over(Window.orderBy("snapshot")))


def profile_snapshot_diff(profiles: DataFrame) -> DataFrame:
    idx = _snapshot_index(profiles)
    top = idx.withColumn("_n", F.max("_idx").over(Window.partitionBy())).where(F.col("_idx") >= F.col("_n") - 1)
    top = top.select("snapshot", (F.col("_idx") == F.col("_n")).alias("_is_new"))
    rows = representative(profiles.join(F.broadcast(top), "snapshot"), ["snapshot"])
    new = rows.where("_is_new").select(*RECORD, *[F.col(c).alias(f"n_{c}") for c in COMPARED],
                                       F.lit(True).alias("_in_new"))
    old = rows.where(~F.col("_is_new")).select(*RECORD, *[F.col(c).alias(f"o_{c}") for c in COMPARED],
                                               F.lit(True).alias("_in_old"))
    j = new.join(old, RECORD, "full_outer")
    diffs = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in COMPARED])))
    change = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    empty = F.array().cast("array<string>")
    out = j.select(*RECORD, change.alias("change"),
                   F.when(change == "changed", diffs).otherwise(empty).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


HISTORY_COLUMNS = ["source", "source_key", "version", "valid_from", "valid_to", "is_current"] + TRACKED
HISTORY_SCHEMA = ("source STRING, source_key STRING, version INT, valid_from DATE, email STRING, phone STRING, "
                  "city STRING, loyalty_tier STRING, marketing_opt_in BOOLEAN, is_current BOOLEAN, valid_to DATE")


def merge_snapshot_into_history(history: DataFrame | None, snapshot_rows: DataFrame, snapshot_date,
                                closed_versions: DataFrame | None = None) -> DataFrame:
    """Type-2 merge of one extract: returns the rows this merge writes --
    the new current versions (``is_current``) and the versions it closes
    (``valid_to`` = this snapshot).  ``history`` holds the current versions;
    ``closed_versions`` (source, source_key, version) the closed ones, read
    only to number the versions of records that come back."""
    snap = F.lit(snapshot_date).cast("date")
    reps = representative(snapshot_rows).select(*RECORD, *[F.col(c).alias(f"n_{c}") for c in TRACKED])
    if history is None:
        return reps.select(*RECORD, F.lit(1).alias("version"), snap.alias("valid_from"),
                           F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
                           *[F.col(f"n_{c}").alias(c) for c in TRACKED])
    current = history.where(F.col("is_current"))
    versions = current.select(*RECORD, "version")
    if closed_versions is not None:
        versions = versions.unionByName(closed_versions.select(*RECORD, "version"))
    last_version = versions.groupBy(*RECORD).agg(F.max("version").alias("_maxv"))
    j = (current.withColumn("_c", F.lit(1))
         .join(reps.withColumn("_s", F.lit(1)), RECORD, "full_outer")
         .join(last_version, RECORD, "left"))
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.col(f"n_{c}"))
    in_cur, in_new = F.col("_c").isNotNull(), F.col("_s").isNotNull()
    kept = j.where(in_cur & in_new & same).select(*HISTORY_COLUMNS)
    ended = j.where(in_cur & ~(in_new & same)).select(
        *RECORD, "version", "valid_from", snap.alias("valid_to"), F.lit(False).alias("is_current"), *TRACKED)
    opened = j.where(in_new & ~(in_cur & same)).select(
        *RECORD, (F.coalesce(F.col("_maxv"), F.lit(0)) + 1).cast("int").alias("version"),
        snap.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        *[F.col(f"n_{c}").alias(c) for c in TRACKED])
    return kept.unionByName(ended).unionByName(opened)


def write_history_merge(spark: SparkSession, path: str, merged: DataFrame) -> None:
    """Write a merge's rows into the history folder, partitioned by
    (is_current, valid_to): the current versions' partition and the
    partition of versions closed at this snapshot are replaced, older closed
    versions are never rewritten, and rerunning a merge rewrites the same
    two partitions."""
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("is_current", "valid_to").parquet(path))


# -- change feed -------------------------------------------------------------
def fold_changes(changes: DataFrame) -> DataFrame:
    """Last change per record by (seq, change_id); copies of a change count once."""
    last = first_per_key(changes, RECORD, [F.col("seq").desc(), F.col("change_id").desc()])
    return last.select(*RECORD, *IMAGE, F.col("seq").alias("last_seq"),
                       F.col("changed_at").alias("last_changed_at"),
                       F.col("change_id").alias("last_change_id"),
                       (F.col("op") == "DELETE").alias("deleted"))


def change_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Current state per record; deletes kept as tombstones so that an older
    change arriving late cannot undo them."""
    return KeyedTable(spark, path, RECORD, [F.col("last_seq").desc(), F.col("last_change_id").desc()],
                      deleted="deleted")


STATE_COLUMNS = RECORD + IMAGE + ["last_seq", "last_changed_at"]


def upsert_profile_changes(current: DataFrame, folded: DataFrame) -> DataFrame:
    """Merge folded changes into current profiles: deleted records go, changed
    ones take the image (customer_id and country kept), new ones are added."""
    b = current.alias("b")
    c = folded.select(*RECORD, *[F.col(x).alias(f"c_{x}") for x in IMAGE], "deleted",
                      F.lit(True).alias("_changed")).alias("c")
    j = b.join(c, RECORD, "full_outer")
    changed = F.col("_changed").isNotNull()
    keep = ~(changed & F.coalesce(F.col("deleted"), F.lit(False)))
    cols = [*RECORD, F.col("customer_id")]
    for x in IMAGE:
        cols.append(F.when(changed, F.col(f"c_{x}")).otherwise(F.col(x)).alias(x))
    cols += [F.col("country"), F.when(changed, F.lit("changes")).otherwise(F.col("updated_from")).alias("updated_from")]
    out = j.where(keep).select(*cols)
    return out.select(*RECORD, "customer_id", "email", "phone", "first_name", "last_name", "country",
                      "city", "loyalty_tier", "marketing_opt_in", "updated_from")


# -- jobs --------------------------------------------------------------------
def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return given.read(spark, tables_dir, "profiles")


def _stored_profiles(spark: SparkSession, tables_dir: str, label: str) -> tuple[Lake, DataFrame]:
    """Store the profiles extracts as a snapshot-partitioned lake table."""
    lake = Lake.for_job(spark, label)
    name = lake.write_table(_profiles(spark, tables_dir), "crm", "profiles", mode="overwrite",
                            partition_by=["snapshot"], zone="raw")
    return lake, spark.table(name)


PROFILE_COLUMNS = ["record_id", "snapshot", "source", "source_key", "customer_id", "email", "phone",
                   "first_name", "last_name", "birth_date", "country", "city", "loyalty_tier",
                   "marketing_opt_in", "updated_at", "attributes"]


def latest_snapshot_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, _ = _stored_profiles(spark, tables_dir, "latest-profiles")
    return snapshots.stored_as_of(lake, "crm", "profiles").select(*PROFILE_COLUMNS)


def profile_as_of_job(spark: SparkSession, tables_dir: str, when: str = "2024-02-01") -> DataFrame:
    lake, _ = _stored_profiles(spark, tables_dir, "profiles-as-of")
    return snapshots.stored_as_of(lake, "crm", "profiles", when).select(*PROFILE_COLUMNS)


def write_snapshot_partition_job(spark: SparkSession, tables_dir: str,
                                 rewrite: str = "2024-02-04") -> DataFrame:
    """Write each weekly extract into its own partition, then one again."""
    lake = Lake.for_job(spark, "snapshots")
    profiles = _profiles(spark, tables_dir)
    values = snapshots.snapshot_values(profiles)
    name = None
    for value in values + [v for v in values if str(v) == rewrite]:
        name = snapshots.write_extract(lake, profiles.where(F.col("snapshot") == F.lit(value)),
                                       "crm", "profiles", zone="raw")
    return spark.table(name).select(*PROFILE_COLUMNS)


def identity_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_resolution(latest_rows(_profiles(spark, tables_dir)))


def _golden(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_rows(_profiles(spark, tables_dir))
    return golden_profile(latest, identity_resolution(latest))


def golden_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "golden")
    name = lake.write_table(_golden(spark, tables_dir), "crm", "golden_profile", mode="overwrite",
                            zone="derived")
    return spark.table(name)


AUDIENCE_SCHEMA = "email STRING, persons BIGINT, customer_id BIGINT"


def marketing_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.sinks.files import export_csv
    lake = Lake.for_job(spark, "audience")
    target = lake.path("exports", "marketing_audience")
    export_csv(marketing_audience(_golden(spark, tables_dir)), target)
    return spark.read.csv(target, header=True, schema=AUDIENCE_SCHEMA, multiLine=True, escape='"')


def profile_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_quality_report(latest_rows(_profiles(spark, tables_dir)))


def profile_snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_snapshot_diff(_profiles(spark, tables_dir))


def profile_scd2_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the extracts one by one, in snapshot order, into the history."""
    lake = Lake.for_job(spark, "scd2")
    path = lake.path("history", "profile_history")
    profiles = _profiles(spark, tables_dir)
    for i, value in enumerate(snapshots.snapshot_values(profiles)):
        extract = profiles.where(F.col("snapshot") == F.lit(value))
        if i == 0:
            merged = merge_snapshot_into_history(None, extract, value)
        else:
            stored = spark.read.schema(HISTORY_SCHEMA).parquet(path)
            merged = merge_snapshot_into_history(stored.where(F.col("is_current")), extract, value,
                                                 stored.where(~F.col("is_current")).select(*RECORD, "version"))
        write_history_merge(spark, path, merged)
    name = lake.name("crm", "profile_history")
    lake.ensure_database("crm")
    spark.sql(f"CREATE TABLE {name} ({HISTORY_SCHEMA}) USING parquet PARTITIONED BY (is_current, valid_to) "
              f"LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name).select(*HISTORY_COLUMNS)


def apply_profile_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "apply-changes")
    state = change_state_table(spark, lake.path("state", "profile_state"))
    state.merge(fold_changes(given.read(spark, tables_dir, "profile_changes")))
    return state.read().select(*STATE_COLUMNS)


def upsert_changes_into_latest_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake.for_job(spark, "upsert-changes")
    profiles = _profiles(spark, tables_dir)
    latest = latest_rows(profiles)
    base = representative(latest.where(F.col("source").isin("crm", "loyalty"))).select(
        *RECORD, "customer_id", *IMAGE, "country", F.lit("snapshot").alias("updated_from"))
    name = lake.write_table(base, "crm", "current_profiles", mode="overwrite", zone="clean")
    cutoff = F.date_add(profiles.select(F.max("snapshot")).scalar(), 1).cast("timestamp_ntz")
    changes = given.read(spark, tables_dir, "profile_changes").where(F.col("changed_at") >= cutoff)
    merged = upsert_profile_changes(spark.table(name), fold_changes(changes)).checkpoint()
    lake.write_table(merged, "crm", "current_profiles", mode="overwrite", zone="clean")
    return spark.table(name)


# -- reference SQL (DuckDB dialect) used by the tests -------------------------
LATEST_PROFILES_SQL = "SELECT * FROM profiles WHERE snapshot = (SELECT max(snapshot) FROM profiles)"

PROFILES_AS_OF_SQL = """
SELECT * FROM profiles
WHERE snapshot = (SELECT max(snapshot) FROM profiles WHERE snapshot <= DATE '{as_of}')
"""

ALL_PROFILES_SQL = "SELECT * FROM profiles"

_WS_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

PERSONS_SQL = f"""
WITH RECURSIVE latest AS ({LATEST_PROFILES_SQL}),
recs AS (SELECT DISTINCT source, source_key, source || ':' || source_key AS node FROM latest),
keys AS (
  SELECT DISTINCT source || ':' || source_key AS node, 'c:' || CAST(customer_id AS VARCHAR) AS k
  FROM latest WHERE customer_id IS NOT NULL
  UNION
  SELECT DISTINCT source || ':' || source_key, 'e:' || lower({_WS_TRIM.format(c='email')})
  FROM latest WHERE email IS NOT NULL AND lower({_WS_TRIM.format(c='email')}) <> ''),
edges AS (SELECT DISTINCT a.node AS a, b.node AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(node, other) USING KEY (node, other) AS (
  SELECT node, node FROM recs
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other),
comp AS (SELECT node, min(other) AS person_key FROM reach GROUP BY node)
SELECT r.source, r.source_key, c.person_key,
       count(*) OVER (PARTITION BY c.person_key) AS component_size
FROM recs r JOIN comp c USING (node)
"""

GOLDEN_PROFILE_SQL = f"""
WITH latest AS ({LATEST_PROFILES_SQL}),
persons AS ({PERSONS_SQL}),
rows AS (
  SELECT p.person_key, l.*,
         CASE l.source WHEN 'shop' THEN 0 WHEN 'crm' THEN 1 WHEN 'loyalty' THEN 2 ELSE 3 END AS prio,
         nullif(lower({_WS_TRIM.format(c='l.email')}), '') AS n_email,
         upper({_WS_TRIM.format(c='l.country')}) AS n_country,
         CASE WHEN l.birth_date = DATE '1900-01-01' THEN NULL ELSE l.birth_date END AS n_birth
  FROM latest l JOIN persons p USING (source, source_key))
SELECT person_key, min(customer_id) AS customer_id,
       arg_min(n_email, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE n_email IS NOT NULL) AS email,
       arg_min(phone, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE phone IS NOT NULL) AS phone,
       arg_min(first_name, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE first_name IS NOT NULL) AS first_name,
       arg_min(last_name, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE last_name IS NOT NULL) AS last_name,
       arg_min(n_birth, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE n_birth IS NOT NULL) AS birth_date,
       arg_min(n_country, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE n_country IS NOT NULL) AS country,
       arg_min(city, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE city IS NOT NULL) AS city,
       arg_min(marketing_opt_in, (prio, -epoch_us(updated_at), -record_id))
         FILTER (WHERE marketing_opt_in IS NOT NULL) AS marketing_opt_in,
       list_sort(list_distinct(list(source))) AS sources,
       count(DISTINCT (source, source_key)) AS records
FROM rows GROUP BY person_key
"""

MARKETING_AUDIENCE_SQL = f"""
SELECT email, count(*) AS persons, min(customer_id) AS customer_id
FROM ({GOLDEN_PROFILE_SQL}) WHERE marketing_opt_in AND email IS NOT NULL GROUP BY email
"""

PROFILE_QUALITY_SQL = f"""
WITH l AS (SELECT *, {_WS_TRIM.format(c='email')} AS t FROM ({LATEST_PROFILES_SQL}))
SELECT source, count(*) AS rows, count(DISTINCT source_key) AS records,
       count(*) - count(DISTINCT source_key) AS repeated_rows,
       count(*) FILTER (WHERE email IS NULL OR t = '') AS email_missing,
       count(*) FILTER (WHERE NOT (email IS NULL OR t = '')
                        AND NOT regexp_full_match(t, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*')) AS email_invalid,
       count(*) FILTER (WHERE phone IS NULL) AS phone_missing,
       count(*) FILTER (WHERE birth_date = DATE '1900-01-01') AS birth_placeholder,
       count(*) FILTER (WHERE birth_date IS NULL) AS birth_missing,
       count(*) FILTER (WHERE country <> upper(country)) AS country_not_upper
FROM l GROUP BY source
"""

_COMPARED_SQL = ", ".join(COMPARED)

SNAPSHOT_DIFF_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot FROM profiles),
s1 AS (SELECT max(snapshot) AS v FROM s),
s0 AS (SELECT max(snapshot) AS v FROM s WHERE snapshot < (SELECT v FROM s1)),
reps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, source_key, snapshot
                                                      ORDER BY record_id DESC) AS rn FROM profiles) WHERE rn = 1),
n AS (SELECT * FROM reps WHERE snapshot = (SELECT v FROM s1)),
o AS (SELECT * FROM reps WHERE snapshot = (SELECT v FROM s0)),
j AS (SELECT coalesce(n.source, o.source) AS source, coalesce(n.source_key, o.source_key) AS source_key,
             n.source IS NOT NULL AS in_new, o.source IS NOT NULL AS in_old,
             list_sort(list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in COMPARED)}],
                                   lambda x: x IS NOT NULL)) AS diffs
      FROM n FULL OUTER JOIN o ON n.source = o.source AND n.source_key = o.source_key)
SELECT source, source_key,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diffs) > 0
"""

SCD2_HISTORY_SQL = f"""
WITH s AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS idx FROM (SELECT DISTINCT snapshot FROM profiles)),
reps AS (SELECT r.*, s.idx FROM (SELECT *, row_number() OVER (PARTITION BY source, source_key, snapshot
                                                               ORDER BY record_id DESC) AS rn FROM profiles) r
         JOIN s USING (snapshot) WHERE rn = 1),
f AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                       OR lag(email) OVER w IS DISTINCT FROM email OR lag(phone) OVER w IS DISTINCT FROM phone
                       OR lag(city) OVER w IS DISTINCT FROM city
                       OR lag(loyalty_tier) OVER w IS DISTINCT FROM loyalty_tier
                       OR lag(marketing_opt_in) OVER w IS DISTINCT FROM marketing_opt_in THEN 1 ELSE 0 END AS st
      FROM reps WINDOW w AS (PARTITION BY source, source_key ORDER BY idx)),
v AS (SELECT *, sum(st) OVER (PARTITION BY source, source_key ORDER BY idx
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM f),
g AS (SELECT source, source_key, version, min(snapshot) AS valid_from, max(idx) AS last_idx,
             arg_min(email, idx) AS email, arg_min(phone, idx) AS phone, arg_min(city, idx) AS city,
             arg_min(loyalty_tier, idx) AS loyalty_tier, arg_min(marketing_opt_in, idx) AS marketing_opt_in
      FROM v GROUP BY 1, 2, 3)
SELECT g.source, g.source_key, CAST(g.version AS INTEGER) AS version, g.valid_from, s.snapshot AS valid_to,
       s.snapshot IS NULL AS is_current, g.email, g.phone, g.city, g.loyalty_tier, g.marketing_opt_in
FROM g LEFT JOIN s ON s.idx = g.last_idx + 1
"""

_FOLD_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, source_key ORDER BY seq DESC, change_id DESC) AS rn
               FROM {changes}) WHERE rn = 1
"""

APPLIED_CHANGES_SQL = f"""
SELECT source, source_key, email, phone, first_name, last_name, city, loyalty_tier, marketing_opt_in,
       seq AS last_seq, changed_at AS last_changed_at
FROM ({_FOLD_SQL.format(changes='profile_changes')}) WHERE op <> 'DELETE'
"""

UPSERTED_PROFILES_SQL = f"""
WITH latest AS ({LATEST_PROFILES_SQL}),
base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, source_key ORDER BY record_id DESC) AS rn
                        FROM latest WHERE source IN ('crm', 'loyalty')) WHERE rn = 1),
ch AS (SELECT * FROM profile_changes
       WHERE changed_at >= CAST((SELECT max(snapshot) FROM profiles) + INTERVAL 1 DAY AS TIMESTAMP)),
f AS ({_FOLD_SQL.format(changes='ch')})
SELECT coalesce(b.source, f.source) AS source, coalesce(b.source_key, f.source_key) AS source_key,
       b.customer_id,
       CASE WHEN f.source IS NOT NULL THEN f.email ELSE b.email END AS email,
       CASE WHEN f.source IS NOT NULL THEN f.phone ELSE b.phone END AS phone,
       CASE WHEN f.source IS NOT NULL THEN f.first_name ELSE b.first_name END AS first_name,
       CASE WHEN f.source IS NOT NULL THEN f.last_name ELSE b.last_name END AS last_name,
       b.country,
       CASE WHEN f.source IS NOT NULL THEN f.city ELSE b.city END AS city,
       CASE WHEN f.source IS NOT NULL THEN f.loyalty_tier ELSE b.loyalty_tier END AS loyalty_tier,
       CASE WHEN f.source IS NOT NULL THEN f.marketing_opt_in ELSE b.marketing_opt_in END AS marketing_opt_in,
       CASE WHEN f.source IS NOT NULL THEN 'changes' ELSE 'snapshot' END AS updated_from
FROM base b FULL OUTER JOIN f ON b.source = f.source AND b.source_key = f.source_key
WHERE f.op IS NULL OR f.op <> 'DELETE'
"""
