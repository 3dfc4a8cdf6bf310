"""Quality jobs over the raw extracts: the quality log, quarantines and drill-down checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcheck.operators import checks
from starcheck.operators.rules import Complete, InRange, InSet, References, Unique, count_rules
from starcheck.operators.suite import TableChecks, quarantine, run_checks
from starcheck.plans.model import LATE_DAYS, RUN_TS, AS_OF, future_date_rules, sales_suite, work_root
from starcheck.plans.model import customer_checks, order_checks, shipping_checks
from starcheck.session import new_run_id
from starcheck.sources.sinks import Warehouse
from starcheck.sources.staging import read_all, read_raw

EXTRACT_LABELS = {"Customer": "stg_customer", "Order": "stg_order", "Shipping": "stg_shipping"}


def quality_log_rows(spark: SparkSession, source_dir: str, run_ts=RUN_TS, future_dates: bool = False) -> DataFrame:
    """The quality run's rows without writing them: one PASS/FAIL row per extract."""
    tables = read_all(spark, source_dir, ["stg_customer", "stg_order", "stg_shipping"])
    return run_checks(tables, sales_suite(run_ts, future_dates), run_ts)


def logged(rows: DataFrame, log_path: str, run_id: str, mode: str = "append") -> DataFrame:
    """Write a run's rows to the quality log and read them back."""
    rows = rows.withColumn("run_id", F.lit(run_id))
    replaced = "static" if mode == "overwrite" else "dynamic"  # the whole log, or this run's folder
    rows.coalesce(1).write.mode("overwrite").partitionBy("run_id").option("partitionOverwriteMode", replaced).parquet(log_path)
    return rows.sparkSession.read.parquet(log_path).where(F.col("run_id") == run_id).drop("run_id")


def quality_run(
    spark: SparkSession,
    source_dir: str,
    run_ts=RUN_TS,
    log_path: str | None = None,
    mode: str = "append",
    future_dates: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the twelve rules over the three extracts and log one row per table.

    The rows of a run are appended to the log (or replace it when ``mode`` is
    'overwrite') in one write, under a run id, and read back from the log.
    A run repeated under its ``run_id`` replaces its own rows, so the log holds it once.
    With ``future_dates`` the date rule fills ``future_date_errors`` and joins
    the verdict; otherwise that counter is 0.
    """
    rows = quality_log_rows(spark, source_dir, run_ts, future_dates)
    return logged(rows, log_path or f"{work_root(spark)}/quality_log", run_id or new_run_id(), mode)


def dq_future_dates(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Rows dated after the run time, per extract: the rule the log declares but the default run leaves at 0."""
    tables = read_all(spark, source_dir, list(EXTRACT_LABELS.values()))
    rules = future_date_rules(run_ts)
    parts = [
        count_rules(tables[t], (rules[label],), tables)
        .where(F.col("counter") == "future_date_errors")
        .select(F.lit(label).alias("table_name"), F.col("value").alias("future_date_errors"))
        for label, t in EXTRACT_LABELS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_shipping_order_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipment-to-order link counter, with its counting rule, and shipments whose customer has no order."""
    return checks.shipment_order_link(read_raw(spark, source_dir, "stg_shipping"), read_raw(spark, source_dir, "stg_order"))


def _quarantine_job(spark, source_dir, checks_for: TableChecks, tables, work_dir=None) -> DataFrame:
    """Split a table into clean and quarantined rows with one write; return the quarantined ones."""
    flagged = quarantine(tables, checks_for).withColumn("quarantined", F.size("failed_rules") > 0)
    wh = Warehouse(spark, f"{work_root(spark, work_dir)}/quarantine")
    run_id = new_run_id()
    name = checks_for.table
    path, _ = wh.write(flagged, name, run_id, partition_by=("quarantined",))
    wh.publish(
        run_id,
        {
            f"{name}_clean": (f"{path}/quarantined=false", -1),
            f"{name}_quarantine": (f"{path}/quarantined=true", -1),
        },
    )
    return (
        spark.read.schema(flagged.schema)
        .parquet(path)
        .where(F.col("quarantined"))
        .select(*[c for c in flagged.columns if c != "quarantined"])
    )


def customer_quarantine(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Customer rows breaking a Customer rule, tagged with the rules; clean rows go to their own table."""
    tables = read_all(spark, source_dir, ["stg_customer"])
    return _quarantine_job(spark, source_dir, customer_checks(), tables, work_dir)


def order_quarantine(spark: SparkSession, source_dir: str, run_ts=RUN_TS, work_dir: str | None = None) -> DataFrame:
    """Order rows breaking an Order rule or dated after the run time, tagged with the rules."""
    tables = read_all(spark, source_dir, ["stg_order", "stg_customer"])
    base = order_checks()
    rules = TableChecks(base.label, base.table, base.rules + (future_date_rules(run_ts)["Order"],))
    return _quarantine_job(spark, source_dir, rules, tables, work_dir)


def shipping_quarantine(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Shipment rows breaking a Shipping rule, tagged with the rules."""
    tables = read_all(spark, source_dir, ["stg_shipping", "stg_customer", "stg_order"])
    return _quarantine_job(spark, source_dir, shipping_checks(), tables, work_dir)


def dq_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counters for order lines."""
    t = read_all(spark, source_dir, ["stg_order_line", "stg_order", "product_feed"])
    return checks.order_line_checks(t["stg_order_line"], t["stg_order"], t["product_feed"])


DUPLICATE_KEYS = {"stg_customer": "Customer_ID", "stg_order": "Order_ID", "stg_shipping": "Shipping_ID"}


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated key of the three extracts, with whether its copies agree or conflict."""
    t = read_all(spark, source_dir, list(DUPLICATE_KEYS))
    return reduce(DataFrame.unionByName, [checks.duplicate_keys(t[n], k, n) for n, k in DUPLICATE_KEYS.items()])


def staging_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in every raw table."""
    t = read_all(spark, source_dir)
    return reduce(DataFrame.unionByName, [checks.exact_duplicates(df, n) for n, df in t.items()])


def dq_customer_age_vs_dob(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Customer rows whose typed age disagrees with the calendar age of their birth date."""
    return checks.age_vs_dob(read_raw(spark, source_dir, "stg_customer"), as_of)


def dq_customer_country_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer country codes and names checked against the country dimension, by raw values."""
    from starcheck.operators.star import dim_country

    t = read_all(spark, source_dir, ["stg_customer", "country_ref"])
    return checks.country_reference(t["stg_customer"], dim_country(t["country_ref"]))


def dq_shipping_date_order(spark: SparkSession, source_dir: str, run_ts=RUN_TS) -> DataFrame:
    """Order of shipment dates: shipped before ordered, updated before shipped, future and missing dates."""
    t = read_all(spark, source_dir, ["stg_shipping", "stg_order"])
    return checks.shipping_date_order(t["stg_shipping"], t["stg_order"], run_ts)


FEEDS = {
    "customer_feed": ("Customer_ID", ("First_Name", "Last_Name", "DOB")),
    "product_feed": ("Product_ID", ("Product_Name", "Cost")),
}


def dq_change_feed_checks(spark: SparkSession, source_dir: str, run_ts=RUN_TS, late_days: int = LATE_DAYS) -> DataFrame:
    """Counters for the two change feeds."""
    t = read_all(spark, source_dir, list(FEEDS))
    return reduce(
        DataFrame.unionByName,
        [checks.change_feed_checks(t[n], n, k, a, run_ts, late_days) for n, (k, a) in FEEDS.items()],
    )


# -- configurable rules -----------------------------------------------------
_RULE_KINDS = {
    "complete": lambda r: Complete(tuple(r["columns"])),
    "unique": lambda r: Unique(tuple(r["columns"])),
    "range": lambda r: InRange(r["column"], ge=r.get("ge"), le=r.get("le"), gt=r.get("gt"), lt=r.get("lt")),
    "domain": lambda r: InSet(r["column"], tuple(r["values"])),
    "reference": lambda r: References(tuple(r["columns"]), r["parent"], tuple(r.get("parent_columns", r["columns"]))),
}


def rules_from_config(config: list[dict]) -> tuple[TableChecks, ...]:
    """Build a suite from plain dictionaries, e.g. loaded from JSON or YAML.

    Each entry is ``{"label": ..., "table": ..., "rules": [{"kind": "complete",
    "columns": [...]}, {"kind": "range", "column": ..., "ge": 0}, ...]}`` with
    kinds complete, unique, range, domain and reference.
    """
    return tuple(
        TableChecks(e.get("label", e["table"]), e["table"], tuple(_RULE_KINDS[r["kind"]](r) for r in e["rules"]))
        for e in config
    )


# A suite over every raw table, used when no configuration is given.
DEFAULT_RULES_CONFIG = [
    {"table": "stg_order_line", "rules": [
        {"kind": "complete", "columns": ["Order_ID", "Product_ID", "Quantity"]},
        {"kind": "range", "column": "Quantity", "gt": 0},
        {"kind": "reference", "columns": ["Order_ID"], "parent": "stg_order"},
        {"kind": "reference", "columns": ["Product_ID"], "parent": "product_feed"},
    ]},
    {"table": "customer_feed", "rules": [
        {"kind": "complete", "columns": ["Customer_ID", "Effective_Date"]},
        {"kind": "unique", "columns": ["Seq"]},
        {"kind": "reference", "columns": ["Customer_ID"], "parent": "stg_customer"},
    ]},
    {"table": "product_feed", "rules": [
        {"kind": "complete", "columns": ["Product_ID", "Effective_Date", "Product_Name", "Cost"]},
        {"kind": "unique", "columns": ["Seq"]},
        {"kind": "range", "column": "Cost", "ge": 0},
    ]},
    {"table": "country_ref", "rules": [
        {"kind": "complete", "columns": ["Country_ISO", "Country_Name"]},
        {"kind": "unique", "columns": ["Country_ISO"]},
    ]},
    {"table": "stg_shipping", "rules": [
        {"kind": "domain", "column": "Status", "values": ["Pending", "Delivered", "Lost", "Returned"]},
        {"kind": "reference", "columns": ["Order_ID"], "parent": "stg_order"},
    ]},
]


def dq_configurable_rules(spark: SparkSession, source_dir: str, config: list[dict] | None = None, run_ts=RUN_TS) -> DataFrame:
    """Run user-defined rules over any raw tables into quality-log rows."""
    suite = rules_from_config(config or DEFAULT_RULES_CONFIG)
    return run_checks(read_all(spark, source_dir), suite, run_ts)




# -- reference SQL (DuckDB), used by the tests to check the jobs above ----------
_TS = f"TIMESTAMP '{RUN_TS:%Y-%m-%d %H:%M:%S}'"
_RUN_DAY = f"DATE '{RUN_TS:%Y-%m-%d}'"
_AS_OF = f"DATE '{AS_OF:%Y-%m-%d}'"

QUALITY_LOG_SQL = f"""
WITH counters AS (
  SELECT 'Customer' AS table_name,
    (SELECT count(*) FROM stg_customer WHERE Customer_ID IS NULL OR "First" IS NULL OR "Last" IS NULL OR Age IS NULL) AS completeness_errors,
    0 AS domain_errors,
    0 AS referential_errors,
    (SELECT count(*) FROM (SELECT Customer_ID FROM stg_customer GROUP BY Customer_ID HAVING count(*) > 1)) AS uniqueness_errors,
    (SELECT count(*) FROM stg_customer WHERE Age < 0 OR Age > 120) AS range_errors,
    0 AS ship_order_link_errors
  UNION ALL
  SELECT 'Order',
    (SELECT count(*) FROM stg_order WHERE Order_ID IS NULL OR Customer_ID IS NULL OR Amount IS NULL),
    0,
    (SELECT count(*) FROM stg_order o WHERE NOT EXISTS (SELECT 1 FROM stg_customer c WHERE c.Customer_ID = o.Customer_ID)),
    (SELECT count(*) FROM (SELECT Order_ID FROM stg_order GROUP BY Order_ID HAVING count(*) > 1)),
    (SELECT count(*) FROM stg_order WHERE Amount <= 0),
    0
  UNION ALL
  SELECT 'Shipping',
    (SELECT count(*) FROM stg_shipping WHERE Shipping_ID IS NULL OR Customer_ID IS NULL OR Status IS NULL),
    (SELECT count(*) FROM stg_shipping WHERE Status NOT IN ('Pending', 'Delivered')),
    (SELECT count(*) FROM stg_shipping s WHERE NOT EXISTS (SELECT 1 FROM stg_customer c WHERE c.Customer_ID = s.Customer_ID)),
    (SELECT count(*) FROM (SELECT Shipping_ID FROM stg_shipping GROUP BY Shipping_ID HAVING count(*) > 1)),
    0,
    (SELECT coalesce(sum(CASE WHEN p.n IS NULL THEN 1 ELSE p.w END), 0) FROM stg_shipping s
       LEFT JOIN (SELECT Customer_ID, count(*) AS n, count(*) FILTER (WHERE Order_ID IS NULL) AS w
                  FROM stg_order GROUP BY Customer_ID) p ON s.Customer_ID = p.Customer_ID)
)
SELECT {_TS} AS check_timestamp, table_name,
  CAST(completeness_errors AS BIGINT) AS completeness_errors,
  CAST(domain_errors AS BIGINT) AS domain_errors,
  CAST(referential_errors AS BIGINT) AS referential_errors,
  CAST(uniqueness_errors AS BIGINT) AS uniqueness_errors,
  CAST(range_errors AS BIGINT) AS range_errors,
  CAST(0 AS BIGINT) AS future_date_errors,
  CAST(ship_order_link_errors AS BIGINT) AS ship_order_link_errors,
  CASE WHEN completeness_errors + domain_errors + referential_errors + uniqueness_errors + range_errors
            + ship_order_link_errors = 0 THEN 'PASS' ELSE 'FAIL' END AS overall_result
FROM counters
"""

FUTURE_DATES_SQL = f"""
SELECT 'Customer' AS table_name, CAST(count(*) FILTER (WHERE Date_of_Birth > {_RUN_DAY}) AS BIGINT) AS future_date_errors FROM stg_customer
UNION ALL
SELECT 'Order', CAST(count(*) FILTER (WHERE Order_Date > {_TS}) AS BIGINT) FROM stg_order
UNION ALL
SELECT 'Shipping', CAST(count(*) FILTER (WHERE Shipping_Date > {_RUN_DAY} OR Status_Update_Date > {_RUN_DAY}) AS BIGINT) FROM stg_shipping
"""

SHIPMENT_ORDER_LINK_SQL = """
SELECT CAST(coalesce(sum(CASE WHEN p.n IS NULL THEN 1 ELSE p.w END), 0) AS BIGINT) AS ship_order_link_errors,
       CAST(count(*) FILTER (WHERE p.n IS NULL) AS BIGINT) AS shipments_without_customer_orders
FROM stg_shipping s
LEFT JOIN (SELECT Customer_ID, count(*) AS n, count(*) FILTER (WHERE Order_ID IS NULL) AS w
           FROM stg_order GROUP BY Customer_ID) p ON s.Customer_ID = p.Customer_ID
"""

CUSTOMER_QUARANTINE_SQL = """
WITH keyed AS (SELECT Customer_ID, count(*) AS n FROM stg_customer GROUP BY Customer_ID),
tagged AS (
  SELECT c.*, list_sort(list_filter([
      CASE WHEN c.Customer_ID IS NULL OR c."First" IS NULL OR c."Last" IS NULL OR c.Age IS NULL THEN 'completeness' END,
      CASE WHEN c.Age < 0 OR c.Age > 120 THEN 'range' END,
      CASE WHEN k.n > 1 THEN 'uniqueness' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM stg_customer c JOIN keyed k ON c.Customer_ID IS NOT DISTINCT FROM k.Customer_ID)
SELECT * FROM tagged WHERE len(failed_rules) > 0
"""

ORDER_QUARANTINE_SQL = f"""
WITH keyed AS (SELECT Order_ID, count(*) AS n FROM stg_order GROUP BY Order_ID),
known AS (SELECT DISTINCT Customer_ID FROM stg_customer WHERE Customer_ID IS NOT NULL),
tagged AS (
  SELECT o.*, list_sort(list_filter([
      CASE WHEN o.Order_ID IS NULL OR o.Customer_ID IS NULL OR o.Amount IS NULL THEN 'completeness' END,
      CASE WHEN kc.Customer_ID IS NULL THEN 'referential' END,
      CASE WHEN k.n > 1 THEN 'uniqueness' END,
      CASE WHEN o.Amount <= 0 THEN 'range' END,
      CASE WHEN o.Order_Date > {_TS} THEN 'future_date' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM stg_order o JOIN keyed k ON o.Order_ID IS NOT DISTINCT FROM k.Order_ID
  LEFT JOIN known kc ON o.Customer_ID = kc.Customer_ID)
SELECT * FROM tagged WHERE len(failed_rules) > 0
"""

SHIPPING_QUARANTINE_SQL = """
WITH keyed AS (SELECT Shipping_ID, count(*) AS n FROM stg_shipping GROUP BY Shipping_ID),
known AS (SELECT DISTINCT Customer_ID FROM stg_customer WHERE Customer_ID IS NOT NULL),
per_customer AS (SELECT Customer_ID, count(*) AS n, count(*) FILTER (WHERE Order_ID IS NULL) AS w
                 FROM stg_order WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID),
tagged AS (
  SELECT s.*, list_sort(list_filter([
      CASE WHEN s.Shipping_ID IS NULL OR s.Customer_ID IS NULL OR s.Status IS NULL THEN 'completeness' END,
      CASE WHEN s.Status IS NOT NULL AND s.Status NOT IN ('Pending', 'Delivered') THEN 'domain' END,
      CASE WHEN kc.Customer_ID IS NULL THEN 'referential' END,
      CASE WHEN k.n > 1 THEN 'uniqueness' END,
      CASE WHEN p.n IS NULL OR p.w > 0 THEN 'ship_order_link' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM stg_shipping s JOIN keyed k ON s.Shipping_ID IS NOT DISTINCT FROM k.Shipping_ID
  LEFT JOIN known kc ON s.Customer_ID = kc.Customer_ID
  LEFT JOIN per_customer p ON s.Customer_ID = p.Customer_ID)
SELECT * FROM tagged WHERE len(failed_rules) > 0
"""

ORDER_LINE_CHECKS_SQL = """
WITH c AS (
  SELECT
    count(*) AS row_count,
    count(*) FILTER (WHERE Order_ID IS NULL OR Product_ID IS NULL OR Quantity IS NULL) AS completeness_errors,
    count(*) FILTER (WHERE Quantity <= 0) AS range_errors,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stg_order o WHERE o.Order_ID = l.Order_ID)) AS order_referential_errors,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.Product_ID = l.Product_ID)) AS product_referential_errors,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_order_line)) AS repeated_rows
  FROM stg_order_line l)
SELECT CAST(row_count AS BIGINT) AS row_count, CAST(completeness_errors AS BIGINT) AS completeness_errors,
  CAST(range_errors AS BIGINT) AS range_errors, CAST(order_referential_errors AS BIGINT) AS order_referential_errors,
  CAST(product_referential_errors AS BIGINT) AS product_referential_errors, CAST(repeated_rows AS BIGINT) AS repeated_rows,
  CASE WHEN completeness_errors + range_errors + order_referential_errors + product_referential_errors = 0
       THEN 'PASS' ELSE 'FAIL' END AS overall_result
FROM c
"""

DUPLICATE_KEYS_SQL = """
SELECT 'stg_customer' AS table_name, Customer_ID AS key_value, CAST(count(*) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM stg_customer d WHERE d.Customer_ID = c.Customer_ID)) AS BIGINT) AS distinct_rows
FROM stg_customer c WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID HAVING count(*) > 1
UNION ALL
SELECT 'stg_order', Order_ID, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_order d WHERE d.Order_ID = o.Order_ID))
FROM stg_order o WHERE Order_ID IS NOT NULL GROUP BY Order_ID HAVING count(*) > 1
UNION ALL
SELECT 'stg_shipping', Shipping_ID, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM stg_shipping d WHERE d.Shipping_ID = s.Shipping_ID))
FROM stg_shipping s WHERE Shipping_ID IS NOT NULL GROUP BY Shipping_ID HAVING count(*) > 1
"""
DUPLICATE_KEYS_SQL = f"SELECT *, distinct_rows > 1 AS conflicting FROM ({DUPLICATE_KEYS_SQL})"

EXACT_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows"
    for t in ("stg_customer", "stg_order", "stg_order_line", "stg_shipping", "customer_feed", "product_feed", "country_ref")
)

AGE_VS_DOB_SQL = f"""
SELECT Customer_ID, Age, Date_of_Birth, CAST(year({_AS_OF}) - year(Date_of_Birth) AS BIGINT) AS derived_age
FROM stg_customer
WHERE Age IS NOT NULL AND Date_of_Birth IS NOT NULL AND Age <> year({_AS_OF}) - year(Date_of_Birth)
"""

COUNTRY_REFERENCE_SQL = """
WITH dim AS (
  SELECT upper(trim(Country_ISO)) AS code, min(Country_Name) AS name
  FROM country_ref WHERE upper(trim(Country_ISO)) <> '' GROUP BY 1),
tagged AS (
  SELECT c.Country_ISO, c.Country,
    CASE WHEN c.Country_ISO IS NULL OR trim(c.Country_ISO) = '' THEN 'missing_code'
         WHEN d.code IS NULL THEN 'unknown_code'
         WHEN c.Country IS NOT NULL AND (d.name IS NULL OR lower(trim(c.Country)) <> lower(trim(d.name))) THEN 'name_mismatch'
    END AS problem
  FROM stg_customer c LEFT JOIN dim d ON upper(trim(c.Country_ISO)) = d.code)
SELECT Country_ISO, Country, problem, CAST(count(*) AS BIGINT) AS rows
FROM tagged WHERE problem IS NOT NULL GROUP BY Country_ISO, Country, problem
"""

SHIPPING_DATE_ORDER_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM stg_order o WHERE o.Order_ID = s.Order_ID
                                       AND s.Shipping_Date < CAST(o.Order_Date AS DATE))) AS BIGINT) AS ship_before_order,
  CAST(count(*) FILTER (WHERE Status_Update_Date < Shipping_Date) AS BIGINT) AS update_before_ship,
  CAST(count(*) FILTER (WHERE Shipping_Date > {_RUN_DAY} OR Status_Update_Date > {_RUN_DAY}) AS BIGINT) AS future_dates,
  CAST(count(*) FILTER (WHERE Shipping_Date IS NULL OR Status_Update_Date IS NULL) AS BIGINT) AS missing_dates
FROM stg_shipping s
"""


def _feed_checks_sql(table: str, key: str, attrs: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS null_key,
  CAST(count(*) FILTER (WHERE Effective_Date IS NULL) AS BIGINT) AS null_effective_date,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT {key}, Effective_Date FROM (SELECT DISTINCT {key}, Effective_Date, {attrs} FROM {table}
        WHERE {key} IS NOT NULL AND Effective_Date IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1)) AS BIGINT) AS same_day_conflicts,
  CAST(count(*) FILTER (WHERE Load_Date - Effective_Date > {LATE_DAYS}) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE Effective_Date > {_RUN_DAY}) AS BIGINT) AS future_effective
FROM {table}"""


CHANGE_FEED_CHECKS_SQL = (
    _feed_checks_sql("customer_feed", "Customer_ID", "First_Name, Last_Name, DOB")
    + "\nUNION ALL\n"
    + _feed_checks_sql("product_feed", "Product_ID", "Product_Name, Cost")
)


# -- each rule of the quality run on its own --------------------------------------------
def _one_rule(spark: SparkSession, source_dir: str, checks_for: TableChecks, index: int) -> DataFrame:
    """One rule of a table's checks, counted alone: a single row with its counter."""
    tables = read_all(spark, source_dir, ["stg_customer", "stg_order", "stg_shipping"])
    rule = checks_for.rules[index]
    counts = count_rules(tables[checks_for.table], (rule,), tables).where(F.col("counter") == rule.counter)
    return counts.agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias(rule.counter))


def dq_customer_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with a NULL Customer_ID, First, Last or Age."""
    return _one_rule(spark, source_dir, customer_checks(), 0)


def dq_customer_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer_ID values held by several rows, NULL being one value."""
    return _one_rule(spark, source_dir, customer_checks(), 1)


def dq_customer_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with Age below 0 or above 120."""
    return _one_rule(spark, source_dir, customer_checks(), 2)


def dq_order_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with a NULL Order_ID, Customer_ID or Amount."""
    return _one_rule(spark, source_dir, order_checks(), 0)


def dq_order_referential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose customer matches no customer row, NULL included."""
    return _one_rule(spark, source_dir, order_checks(), 1)


def dq_order_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order_ID values held by several rows, NULL being one value."""
    return _one_rule(spark, source_dir, order_checks(), 2)


def dq_order_amount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with Amount zero or negative."""
    return _one_rule(spark, source_dir, order_checks(), 3)


def dq_shipping_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows with a NULL Shipping_ID, Customer_ID or Status."""
    return _one_rule(spark, source_dir, shipping_checks(), 0)


def dq_shipping_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows whose Status is neither Pending nor Delivered, exactly."""
    return _one_rule(spark, source_dir, shipping_checks(), 1)


def dq_shipping_referential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows whose customer matches no customer row, NULL included."""
    return _one_rule(spark, source_dir, shipping_checks(), 2)


def dq_shipping_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping_ID values held by several rows, NULL being one value."""
    return _one_rule(spark, source_dir, shipping_checks(), 3)


def dq_shipping_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shipment-to-order link counter alone."""
    return _one_rule(spark, source_dir, shipping_checks(), 4)


def _counter_sql(counter: str, label: str) -> str:
    return f"SELECT {counter} FROM ({QUALITY_LOG_SQL}) WHERE table_name = '{label}'"


RULE_SQL = {
    "dq_customer_completeness": _counter_sql("completeness_errors", "Customer"),
    "dq_customer_uniqueness": _counter_sql("uniqueness_errors", "Customer"),
    "dq_customer_age_range": _counter_sql("range_errors", "Customer"),
    "dq_order_completeness": _counter_sql("completeness_errors", "Order"),
    "dq_order_referential": _counter_sql("referential_errors", "Order"),
    "dq_order_uniqueness": _counter_sql("uniqueness_errors", "Order"),
    "dq_order_amount_range": _counter_sql("range_errors", "Order"),
    "dq_shipping_completeness": _counter_sql("completeness_errors", "Shipping"),
    "dq_shipping_domain": _counter_sql("domain_errors", "Shipping"),
    "dq_shipping_referential": _counter_sql("referential_errors", "Shipping"),
    "dq_shipping_uniqueness": _counter_sql("uniqueness_errors", "Shipping"),
    "dq_shipping_link": _counter_sql("ship_order_link_errors", "Shipping"),
}
