"""Jobs over the receipt table (``receipt_base``), the largest checked table.

Receipts are skewed: one frame contract holds about a tenth of them.  Jobs
that end in a per-contract result aggregate receipts by contract (with a
map-side partial step) *before* joining contracts, so the hot contract is a
handful of rows at the join.  Row-level jobs that must keep every receipt
join the contracts' few needed columns and rely on adaptive execution to
broadcast them when their measured size is small, or to split the hot
contract's partition when it is not.

Receipts may be loaded more than once: exact copies, or re-sent with the
same id and a later ``loaded_at``.  Jobs that need one row per receipt keep
the latest load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.text import is_missing, strip_white
from tablewarden.functions.times import micros_between, month_start, whole_days_between
from tablewarden.operators.dedup import latest_per_key
from tablewarden.operators.ordered import sequence_within_key
from tablewarden.plans.common import new_store, read
from tablewarden.plans.registry import receipt_null_rules
from tablewarden.sources.schemas import RECEIPT_BASE

RECEIPT_COLUMNS = [f.name for f in RECEIPT_BASE.fields]
DAY_SECONDS = 86_400


def latest_receipts(receipts: DataFrame, *columns: str) -> DataFrame:
    """One row per receipt_id: the one with the greatest loaded_at.

    ``columns`` names those the caller needs besides these two, all by default;
    others are neither read nor shuffled.
    """
    needed = receipts.select("receipt_id", *columns, "loaded_at") if columns else receipts
    return latest_per_key(needed, ["receipt_id"], ["loaded_at"])


def receipt_dedup_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the receipt table with one row per receipt, its latest load."""
    store = new_store(spark, "receipt-dedup")
    return store.publish("receipt_base", latest_receipts(read(spark, root, "receipt_base")))


RECEIPT_DEDUP_PUBLISH_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY loaded_at DESC) rn FROM receipt_base)
WHERE rn = 1
"""


def department_month(receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Received amounts per department and month of receipt_date, deduplicated receipts."""
    per_contract = (
        latest_receipts(receipts, "contract_id", "receipt_date", "amount", "budget_profit")
        .groupBy("contract_id", month_start("receipt_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("amount").alias("amount"),
            F.count_if(F.col("amount").isNull()).alias("missing_amount"),
            F.count_if(F.col("budget_profit") < 0).alias("negative_profit"),
        )
    )
    depts = contracts.select("contract_id", F.coalesce("department", F.lit("(none)")).alias("_dept"))
    joined = per_contract.join(depts, "contract_id", "left")
    return (
        joined.groupBy(F.coalesce("_dept", F.lit("(no contract)")).alias("department"), "month")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
            F.sum("missing_amount").alias("missing_amount"),
            F.sum("negative_profit").alias("negative_profit"),
        )
    )


def receipts_by_department_month(spark: SparkSession, root: str) -> DataFrame:
    return department_month(read(spark, root, "receipt_base"), read(spark, root, "manage_contract"))


RECEIPTS_BY_DEPARTMENT_MONTH_SQL = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY loaded_at DESC) rn FROM receipt_base) WHERE rn = 1)
SELECT CASE WHEN m.contract_id IS NULL THEN '(no contract)' ELSE coalesce(m.department, '(none)') END AS department,
       CAST(date_trunc('month', r.receipt_date) AS DATE) AS month, count(*) AS receipts,
       CAST(sum(r.amount) AS DECIMAL(28,2)) AS amount, count(*) FILTER (WHERE r.amount IS NULL) AS missing_amount,
       count(*) FILTER (WHERE r.budget_profit < 0) AS negative_profit
FROM r LEFT JOIN manage_contract m ON r.contract_id = m.contract_id
GROUP BY 1, 2
"""


def after_contract_end(receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Receipts dated after their contract's end_date, with the days between."""
    ends = contracts.where(F.col("end_date").isNotNull()).select("contract_id", "end_date")
    return (
        receipts.select("receipt_id", "contract_id", "receipt_date")
        .join(ends, "contract_id")
        .where(F.col("end_date") < F.col("receipt_date"))
        .select("receipt_id", "contract_id", "receipt_date", "end_date",
                whole_days_between("end_date", "receipt_date").alias("days_after"))
    )


def receipts_after_contract_end(spark: SparkSession, root: str) -> DataFrame:
    return after_contract_end(read(spark, root, "receipt_base"), read(spark, root, "manage_contract"))


RECEIPTS_AFTER_CONTRACT_END_SQL = """
SELECT r.receipt_id, r.contract_id, r.receipt_date, m.end_date,
       CAST(floor((epoch_us(r.receipt_date) - epoch_us(m.end_date)) / 86400000000.0) AS BIGINT) AS days_after
FROM receipt_base r JOIN manage_contract m ON r.contract_id = m.contract_id
WHERE m.end_date IS NOT NULL AND m.end_date < r.receipt_date
"""


def payer_mismatch(receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Receipts whose payer differs from the contract's customer (trimmed, case-sensitive)."""
    customers = contracts.where(F.col("customer_name").isNotNull()).select("contract_id", "customer_name")
    return (
        receipts.where(F.col("payer_name").isNotNull()).select("receipt_id", "contract_id", "payer_name")
        .join(customers, "contract_id")
        .where(strip_white("payer_name") != strip_white("customer_name"))
        .select("receipt_id", "contract_id", "payer_name", "customer_name")
    )


def receipt_payer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return payer_mismatch(read(spark, root, "receipt_base"), read(spark, root, "manage_contract"))


RECEIPT_PAYER_MISMATCH_SQL = """
SELECT r.receipt_id, r.contract_id, r.payer_name, m.customer_name
FROM receipt_base r JOIN manage_contract m ON r.contract_id = m.contract_id
WHERE r.payer_name IS NOT NULL AND m.customer_name IS NOT NULL AND trim(r.payer_name) <> trim(m.customer_name)
"""


def orphans(receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Receipts whose non-NULL contract_id matches no contract."""
    return (
        receipts.where(F.col("contract_id").isNotNull())
        .select("receipt_id", "contract_id", "receipt_no", "amount", "loaded_at")
        .join(contracts.select("contract_id"), "contract_id", "left_anti")
        .select("receipt_id", "contract_id", "receipt_no", "amount", "loaded_at")
    )


def receipt_orphans(spark: SparkSession, root: str) -> DataFrame:
    return orphans(read(spark, root, "receipt_base"), read(spark, root, "manage_contract"))


RECEIPT_ORPHANS_SQL = """
SELECT receipt_id, contract_id, receipt_no, amount, loaded_at FROM receipt_base r
WHERE contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM manage_contract m WHERE m.contract_id = r.contract_id)
"""


def repeated_loads(receipts: DataFrame) -> DataFrame:
    """Receipt ids loaded two or more times, with their copies and distinct versions.

    Ids and load times alone tell which receipts repeat; only those few are compared whole.
    """
    loads = (
        receipts.groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("copies") >= 2)
    )
    same = F.col("receipt_id").eqNullSafe(F.col("_id"))
    repeated = receipts.select(*RECEIPT_COLUMNS).join(loads.select(F.col("receipt_id").alias("_id")), same, "left_semi")
    versions = repeated.distinct().groupBy(F.col("receipt_id").alias("_id")).agg(F.count(F.lit(1)).alias("versions"))
    return loads.join(versions, same).select("receipt_id", "copies", "versions", "first_loaded_at", "last_loaded_at")


def receipt_repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    return repeated_loads(read(spark, root, "receipt_base"))


RECEIPT_REPEATED_LOADS_SQL = """
WITH g AS (SELECT receipt_id, count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
           FROM receipt_base GROUP BY receipt_id HAVING count(*) >= 2),
v AS (SELECT receipt_id, count(*) AS versions FROM (SELECT DISTINCT * FROM receipt_base) GROUP BY receipt_id)
SELECT g.receipt_id, g.copies, v.versions, g.first_loaded_at, g.last_loaded_at FROM g JOIN v USING (receipt_id)
"""


def negative_profit(receipts: DataFrame) -> DataFrame:
    """Per contract, receipts with budget_profit < 0 (NULL and NaN are not negative)."""
    return (
        receipts.where(F.col("budget_profit") < 0)
        .groupBy("contract_id")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("budget_profit").alias("profit_sum"), F.min("budget_profit").alias("min_profit"))
    )


def receipt_negative_profit(spark: SparkSession, root: str) -> DataFrame:
    return negative_profit(read(spark, root, "receipt_base"))


RECEIPT_NEGATIVE_PROFIT_SQL = """
SELECT contract_id, count(*) AS receipts, sum(budget_profit) AS profit_sum, min(budget_profit) AS min_profit
FROM receipt_base WHERE budget_profit < 0 AND NOT isnan(budget_profit) GROUP BY contract_id
"""


def late_loads(receipts: DataFrame, days: int = 30) -> DataFrame:
    """Receipts loaded more than ``days`` after their receipt date, with whole days of delay."""
    late = micros_between("receipt_date", "loaded_at") > F.lit(days * DAY_SECONDS * 1_000_000)
    return receipts.where(late).select(
        "receipt_id", "contract_id", "receipt_date", "loaded_at", whole_days_between("receipt_date", "loaded_at").alias("delay_days")
    )


def receipt_late_loads(spark: SparkSession, root: str) -> DataFrame:
    return late_loads(read(spark, root, "receipt_base"))


RECEIPT_LATE_LOADS_SQL = """
SELECT receipt_id, contract_id, receipt_date, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(receipt_date)) / 86400000000.0) AS BIGINT) AS delay_days
FROM receipt_base WHERE epoch_us(loaded_at) - epoch_us(receipt_date) > 2592000000000
"""


def overrun(receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracts whose received amounts (deduplicated receipts) exceed the contract amount."""
    received = (
        latest_receipts(receipts, "contract_id", "amount")
        .groupBy("contract_id")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("received"), F.count(F.lit(1)).alias("receipts"),
             F.count("amount").alias("_amounts"))
    )
    return (
        contracts.where(F.col("contract_amount").isNotNull())
        .select("contract_id", "contract_no", "contract_amount")
        .join(received, "contract_id")
        .where((F.col("_amounts") > 0) & (F.col("received") > F.col("contract_amount")))
        .select("contract_id", "contract_no", "contract_amount", "received", "receipts",
                (F.col("received") - F.col("contract_amount")).cast("decimal(29,2)").alias("overrun"))
    )


def contract_overrun(spark: SparkSession, root: str) -> DataFrame:
    return overrun(read(spark, root, "receipt_base"), read(spark, root, "manage_contract"))


CONTRACT_OVERRUN_SQL = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY loaded_at DESC) rn FROM receipt_base) WHERE rn = 1),
g AS (SELECT contract_id, sum(amount) AS received, count(*) AS receipts, count(amount) AS amounts FROM r GROUP BY contract_id)
SELECT m.contract_id, m.contract_no, m.contract_amount, CAST(g.received AS DECIMAL(28,2)) AS received, g.receipts,
       CAST(g.received - m.contract_amount AS DECIMAL(29,2)) AS overrun
FROM manage_contract m JOIN g ON m.contract_id = g.contract_id
WHERE m.contract_amount IS NOT NULL AND g.amounts > 0 AND g.received > m.contract_amount
"""


def future_dates(receipts: DataFrame) -> DataFrame:
    """Receipts dated after the moment they were loaded."""
    return receipts.where(F.col("receipt_date") > F.col("loaded_at")).select("receipt_id", "contract_id", "receipt_date", "loaded_at")


def receipt_future_dates(spark: SparkSession, root: str) -> DataFrame:
    return future_dates(read(spark, root, "receipt_base"))


RECEIPT_FUTURE_DATES_SQL = """
SELECT receipt_id, contract_id, receipt_date, loaded_at FROM receipt_base WHERE receipt_date > loaded_at
"""

NULL_COUNT_COLUMNS = ["row_count", "null_contract", "null_amount", "null_profit", "nan_profit", "null_currency"]


def daily_null_counts(receipts: DataFrame) -> DataFrame:
    """Missing-value counts of receipt fields per load day (the calendar date of loaded_at)."""
    return receipts.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("contract_id").isNull()).alias("null_contract"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("budget_profit").isNull()).alias("null_profit"),
        F.count_if(F.isnan("budget_profit")).alias("nan_profit"),
        F.count_if(is_missing("currency")).alias("null_currency"),
    )


def with_null_rate(counts: DataFrame) -> DataFrame:
    return counts.select("load_date", *NULL_COUNT_COLUMNS, (F.col("null_profit") / F.col("row_count")).alias("profit_null_rate"))


def receipt_daily_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return with_null_rate(daily_null_counts(read(spark, root, "receipt_base")))


RECEIPT_DAILY_NULL_RATE_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
       count(*) FILTER (WHERE contract_id IS NULL) AS null_contract, count(*) FILTER (WHERE amount IS NULL) AS null_amount,
       count(*) FILTER (WHERE budget_profit IS NULL) AS null_profit, count(*) FILTER (WHERE isnan(budget_profit)) AS nan_profit,
       count(*) FILTER (WHERE currency IS NULL OR currency = '') AS null_currency,
       (count(*) FILTER (WHERE budget_profit IS NULL)) / count(*) AS profit_null_rate
FROM receipt_base GROUP BY 1
"""


def incremental_null_counts(store, name: str, receipts: DataFrame, cutoff) -> DataFrame:
    """Add the receipts loaded in ``(watermark, cutoff]`` to the stored daily counts.

    The counts and the watermark are published together in one commit, so a
    run stopped before its commit leaves the previous counts and watermark,
    and rerunning it counts its rows exactly once.  A cutoff at or before the
    stored watermark changes nothing.
    """
    from tablewarden.plans.checks import at_literal

    cutoff_text = str(cutoff)
    if store.exists(name):
        stored = store.read(name)
        watermark = store.state(name).meta.get("watermark")
    else:
        stored, watermark = None, None
    if watermark is not None and watermark >= cutoff_text:
        return stored
    window = F.col("loaded_at") <= at_literal(cutoff_text)
    if watermark is not None:
        window = window & (F.col("loaded_at") > at_literal(watermark))
    fresh = daily_null_counts(receipts.where(window))
    merged = fresh if stored is None else stored.unionByName(fresh).groupBy("load_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in NULL_COUNT_COLUMNS]
    )
    return store.publish(name, merged, meta={"watermark": cutoff_text})


def receipt_incremental_check(spark: SparkSession, root: str) -> DataFrame:
    """Daily null counts built by successive runs up to rising cutoffs, one of them repeated.

    The cutoffs are the first instants of the years the loads span, then the
    last load time; the middle run is repeated, as after a restart.
    """
    receipts = read(spark, root, "receipt_base")
    bounds = receipts.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds.hi is None:
        return with_null_rate(daily_null_counts(receipts))
    store = new_store(spark, "receipt-incremental")
    cutoffs = [f"{y}-01-01 00:00:00" for y in range(bounds.lo.year + 1, bounds.hi.year + 1)]
    cutoffs.append(bounds.hi.isoformat(sep=" "))
    if len(cutoffs) > 1:
        cutoffs.insert(len(cutoffs) // 2, cutoffs[len(cutoffs) // 2 - 1])
    for c in cutoffs:
        incremental_null_counts(store, "daily_null_counts", receipts, c)
    return with_null_rate(store.read("daily_null_counts"))


RECEIPT_INCREMENTAL_CHECK_SQL = RECEIPT_DAILY_NULL_RATE_SQL


def currency_mix(receipts: DataFrame) -> DataFrame:
    """Contracts whose receipts (latest load of each) use more than one currency value.

    Amounts of such contracts cannot be summed without conversion.  The
    receipts are first reduced per contract and currency (a partial
    aggregate, so the hot contract is a handful of rows), then per contract.
    """
    per_currency = (
        latest_receipts(receipts, "contract_id", "currency")
        .where(F.col("contract_id").isNotNull())
        .groupBy("contract_id", "currency")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_currency.groupBy("contract_id")
        .agg(
            F.count(F.lit(1)).alias("currencies"),
            # One-field structs keep a NULL currency, which collect_list would drop.
            F.transform(F.sort_array(F.collect_list(F.struct("currency"))), lambda x: x["currency"]).alias("currency_values"),
            F.sum("_n").alias("receipts"),
        )
        .where(F.col("currencies") > 1)
    )


def receipt_currency_mix(spark: SparkSession, root: str) -> DataFrame:
    """Contracts paid in more than one currency value (as stored, NULL counting as one)."""
    return currency_mix(read(spark, root, "receipt_base"))


RECEIPT_CURRENCY_MIX_SQL = """
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY loaded_at DESC) rn FROM receipt_base) WHERE rn = 1),
c AS (SELECT contract_id, currency, count(*) AS n FROM r WHERE contract_id IS NOT NULL GROUP BY 1, 2)
SELECT contract_id, count(*) AS currencies, list_sort(list(currency), 'ASC', 'NULLS FIRST') AS currency_values, sum(n) AS receipts
FROM c GROUP BY contract_id HAVING count(*) > 1
"""


def gate_receipts(receipts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every receipt with ``broken_rules``: ascending ids of the NOT_NULL rules whose column it lacks."""
    types = dict(receipts.dtypes)
    broken = [
        F.when(is_missing(column, text=types[column] == "string"), F.lit(rule_id).cast("bigint"))
        for rule_id, _, _, column in sorted(receipt_null_rules(rules, receipts.schema))
    ]
    found = F.filter(F.array(*broken), lambda x: x.isNotNull()) if broken else F.array().cast("array<bigint>")
    return receipts.withColumn("broken_rules", found)


def receipt_gate(spark: SparkSession, root: str) -> DataFrame:
    """Publish the receipts that break no rule; quarantine the others with the rules they break."""
    store = new_store(spark, "receipt-gate")
    marked = gate_receipts(read(spark, root, "receipt_base"), read(spark, root, "check_rules"))
    clean = store.publish("receipt_base", marked.where(F.size("broken_rules") == 0).drop("broken_rules"))
    quarantined = store.publish("receipt_quarantine", marked.where(F.size("broken_rules") > 0))
    return clean.withColumn("broken_rules", F.array().cast("array<bigint>")).unionByName(quarantined)


def value_drift(receipts: DataFrame, columns: tuple[str, ...] = ("amount", "budget_profit")) -> DataFrame:
    """How far the distribution of each column moves from one load month to the next that has values.

    ``distance`` is the greatest difference between the shares of values up to
    any x in the two months (the Kolmogorov-Smirnov distance).  Equal values are
    counted first.  Then both months' counts run along one order of values, which is cut
    into ranges, so a month may hold any share of the receipts.
    """
    return reduce(DataFrame.unionByName, [_column_drift(receipts, c) for c in columns])


def _column_drift(receipts: DataFrame, column: str) -> DataFrame:
    value = F.col(column)
    usable = value.isNotNull() & ~F.isnan(value.cast("double"))
    counts = receipts.where(usable).groupBy(
        F.trunc(F.to_date("loaded_at"), "month").alias("month"), F.when(value == 0, F.lit(0).cast(receipts.schema[column].dataType)).otherwise(value).alias("x")
    ).agg(F.count(F.lit(1)).alias("c"))
    # One row for each month with values.
    near = Window.orderBy("month")
    months = counts.groupBy("month").agg(F.sum("c").alias("n")).select(
        "month", "n", F.lag("month").over(near).alias("previous_month"), F.lag("n").over(near).alias("previous_n"), F.lead("month").over(near).alias("next_month")
    )
    known = counts.join(months.select("month", "previous_month", "next_month"), "month")
    none = F.lit(0).cast("bigint")
    both = known.where("previous_month IS NOT NULL").select("month", "x", F.col("c").alias("own"), none.alias("before")).unionByName(
        known.where("next_month IS NOT NULL").select(F.col("next_month").alias("month"), "x", none.alias("own"), F.col("c").alias("before"))
    )
    steps = sequence_within_key(both.groupBy("month", "x").agg(F.sum("own").alias("own"), F.sum("before").alias("before")), ["month"], ["x"], running=["own", "before"])
    distance = F.max(F.abs(F.col("_run_own") / F.col("n") - F.col("_run_before") / F.col("previous_n")))
    return steps.join(months, "month").groupBy("month", "previous_month", "n", "previous_n").agg(distance.alias("distance")).select(
        F.lit(column).alias("column_name"), F.col("month").alias("load_month"), "previous_month", "n", "previous_n", "distance"
    )


def receipt_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of receipt amounts and budget profits between load months."""
    return value_drift(read(spark, root, "receipt_base"))


RECEIPT_VALUE_DRIFT_SQL = """
WITH v AS (
  SELECT 'amount' AS column_name, CAST(date_trunc('month', loaded_at) AS DATE) AS m, CAST(amount AS DOUBLE) AS x FROM receipt_base WHERE amount IS NOT NULL
  UNION ALL
  SELECT 'budget_profit', CAST(date_trunc('month', loaded_at) AS DATE), budget_profit + 0.0 FROM receipt_base WHERE budget_profit IS NOT NULL AND NOT isnan(budget_profit)),
n AS (SELECT column_name, m, count(*) AS n FROM v GROUP BY 1, 2),
p AS (SELECT *, lag(m) OVER w AS previous_month, lag(n) OVER w AS previous_n FROM n WINDOW w AS (PARTITION BY column_name ORDER BY m)),
b AS (SELECT p.column_name, p.m, v.x, CASE WHEN v.m = p.m THEN 1.0 / p.n ELSE -1.0 / p.previous_n END AS d
      FROM p JOIN v ON v.column_name = p.column_name AND v.m IN (p.m, p.previous_month) WHERE p.previous_month IS NOT NULL),
g AS (SELECT column_name, m, x, sum(d) AS d FROM b GROUP BY 1, 2, 3),
r AS (SELECT column_name, m, abs(sum(d) OVER (PARTITION BY column_name, m ORDER BY x)) AS a FROM g)
SELECT p.column_name, p.m AS load_month, p.previous_month, p.n, p.previous_n, max(r.a) AS distance
FROM p JOIN r ON r.column_name = p.column_name AND r.m = p.m GROUP BY 1, 2, 3, 4, 5
"""
