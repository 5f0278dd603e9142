"""Jobs over the warehouse's contract table (``manage_contract``) and its change feed.

The change feed (``contract_changes``) may repeat rows and deliver changes
out of order; every job removes exact repeats and orders changes by
``changed_at`` then ``change_seq``, never by feed position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import is_blank, is_missing, nfc_trim, strip_white, upper_trim
from tablewarden.operators.components import connected_components
from tablewarden.operators.edits import edit_rows, latest_changes, merge_changes
from tablewarden.operators.ordered import sequence_within_key
from tablewarden.plans.common import new_store, read
from tablewarden.sources.schemas import MANAGE_CONTRACT

CHANGED_FIELDS = ["leader_name", "contract_amount", "status", "end_date"]
_ORDER = ["changed_at", "change_seq"]
CONTRACT_COLUMNS = [f.name for f in MANAGE_CONTRACT.fields]


def merge_contract_changes(contracts: DataFrame, changes: DataFrame) -> DataFrame:
    """The contract table after its feed: the latest change per contract wins.

    INSERT/UPDATE set the four changed fields and ``updated_at``; a new id is
    inserted with NULL elsewhere; DELETE removes; unknown deletes do nothing.
    """
    latest = latest_changes(changes, "contract_id", _ORDER)
    stamp = {"updated_at": F.col("_c_changed_at")}
    return merge_changes(
        contracts, latest, "contract_id", CHANGED_FIELDS, upsert_ops=["INSERT", "UPDATE"], delete_ops=["DELETE"],
        on_update=stamp, on_insert=stamp,
    )


def contract_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the contract change feed into the contract table and publish the result."""
    store = new_store(spark, "contract-merge")
    store.publish("manage_contract", read(spark, root, "manage_contract"))
    merged = merge_contract_changes(store.read("manage_contract"), read(spark, root, "contract_changes"))
    return store.publish("manage_contract", merged)


CONTRACT_CHANGES_MERGE_SQL = """
WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, upper(op) AS uop,
        row_number() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, change_seq DESC) rn
      FROM (SELECT DISTINCT * FROM contract_changes)) WHERE rn = 1)
SELECT m.contract_id, m.contract_no, m.contract_name, m.customer_name, m.department,
       CASE WHEN l.uop IN ('INSERT', 'UPDATE') THEN l.leader_name ELSE m.leader_name END AS leader_name,
       m.signed_date, m.start_date,
       CASE WHEN l.uop IN ('INSERT', 'UPDATE') THEN l.end_date ELSE m.end_date END AS end_date,
       CASE WHEN l.uop IN ('INSERT', 'UPDATE') THEN l.contract_amount ELSE m.contract_amount END AS contract_amount,
       m.currency,
       CASE WHEN l.uop IN ('INSERT', 'UPDATE') THEN l.status ELSE m.status END AS status,
       CASE WHEN l.uop IN ('INSERT', 'UPDATE') THEN l.changed_at ELSE m.updated_at END AS updated_at
FROM manage_contract m LEFT JOIN l ON m.contract_id = l.contract_id
WHERE l.uop IS NULL OR l.uop <> 'DELETE'
UNION ALL
SELECT l.contract_id, NULL, NULL, NULL, NULL, l.leader_name, NULL, NULL, l.end_date, l.contract_amount, NULL,
       l.status, l.changed_at
FROM l WHERE l.uop IN ('INSERT', 'UPDATE') AND l.contract_id NOT IN (SELECT contract_id FROM manage_contract)
"""


def contract_history(contracts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each contract: version 0 as stored, then one per distinct change."""
    initial = contracts.select(
        "contract_id", *CHANGED_FIELDS, F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(0).alias("_phase"),
        F.lit(None).cast("bigint").alias("change_seq"), F.lit(False).alias("deleted"),
    )
    feed = changes.distinct().select(
        "contract_id", *CHANGED_FIELDS, F.col("changed_at").alias("ts"), F.lit(1).alias("_phase"), "change_seq",
        F.coalesce(F.upper("op") == "DELETE", F.lit(False)).alias("deleted"),
    )
    # Version 0 is the stored row; each change adds one, so a version number is the running
    # count of changes (contracts only in the feed start at 1).
    events = initial.unionByName(feed).withColumn("_change", (F.col("_phase") == 1).cast("int"))
    seq = sequence_within_key(events, ["contract_id"], ["_phase", "ts", "change_seq"], lead=["ts"], running=["_change"])
    return seq.select(
        "contract_id", F.col("_run__change").cast("int").alias("version"), *CHANGED_FIELDS,
        F.col("ts").alias("valid_from"), F.col("_lead_ts").alias("valid_to"), "deleted",
    )


def contract_versions(spark: SparkSession, root: str) -> DataFrame:
    return contract_history(read(spark, root, "manage_contract"), read(spark, root, "contract_changes"))


CONTRACT_VERSIONS_SQL = """
WITH e AS (
  SELECT contract_id, leader_name, contract_amount, status, end_date, CAST(NULL AS TIMESTAMP) AS ts, 0 AS phase,
         CAST(NULL AS BIGINT) AS change_seq, false AS deleted FROM manage_contract
  UNION ALL
  SELECT contract_id, leader_name, contract_amount, status, end_date, changed_at, 1, change_seq,
         coalesce(upper(op) = 'DELETE', false) FROM (SELECT DISTINCT * FROM contract_changes)),
n AS (SELECT *, lead(ts) OVER w AS valid_to, row_number() OVER w AS rn,
             max(CASE WHEN phase = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY contract_id) AS has0
      FROM e WINDOW w AS (PARTITION BY contract_id ORDER BY phase, ts, change_seq))
SELECT contract_id, CAST(rn - has0 AS INTEGER) AS version, leader_name, contract_amount, status, end_date,
       ts AS valid_from, valid_to, deleted
FROM n
"""


def latest_leaders(changes: DataFrame) -> DataFrame:
    """Per contract, the leader_name of its latest UPDATE change."""
    updates = latest_changes(changes.where(F.upper("op") == "UPDATE"), "contract_id", _ORDER)
    return updates.select("contract_id", "leader_name")


def contract_leader_edit(spark: SparkSession, root: str) -> DataFrame:
    """Apply each contract's latest leader from the feed and publish the edited table."""
    store = new_store(spark, "leader-edit")
    contracts = read(spark, root, "manage_contract")
    edited = edit_rows(contracts, latest_leaders(read(spark, root, "contract_changes")), ["contract_id"], ["leader_name"], check=False)
    return store.publish("manage_contract", edited)


CONTRACT_LEADER_EDIT_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY changed_at DESC, change_seq DESC) rn
      FROM (SELECT DISTINCT * FROM contract_changes WHERE upper(op) = 'UPDATE')) WHERE rn = 1)
SELECT m.contract_id, m.contract_no, m.contract_name, m.customer_name, m.department,
       CASE WHEN l.contract_id IS NULL THEN m.leader_name ELSE l.leader_name END AS leader_name,
       m.signed_date, m.start_date, m.end_date, m.contract_amount, m.currency, m.status, m.updated_at
FROM manage_contract m LEFT JOIN l ON m.contract_id = l.contract_id
"""


def normalized_number(c: str = "contract_no"):
    """Contract number without surrounding white space, upper-cased."""
    return F.upper(strip_white(c))


def number_duplicates(contracts: DataFrame) -> DataFrame:
    """Normalized contract numbers held by two or more contracts.

    Shared numbers are found by their smallest and greatest contract first, so
    that ids are only collected for those.
    """
    numbered = contracts.where(F.col("contract_no").isNotNull()).select(normalized_number().alias("contract_no_norm"), "contract_id", "contract_no")
    shared = numbered.groupBy("contract_no_norm").agg(F.min("contract_id").alias("lo"), F.max("contract_id").alias("hi")).where("lo != hi")
    return numbered.join(shared, "contract_no_norm", "left_semi").groupBy("contract_no_norm").agg(
        F.count_distinct("contract_id").alias("contracts"),
        F.sort_array(F.collect_set("contract_id")).alias("contract_ids"),
        F.count_distinct("contract_no").alias("variants"),
    )


def contract_number_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return number_duplicates(read(spark, root, "manage_contract"))


CONTRACT_NUMBER_DUPLICATES_SQL = """
SELECT upper(trim(contract_no)) AS contract_no_norm, count(DISTINCT contract_id) AS contracts,
       list_sort(list(DISTINCT contract_id)) AS contract_ids, count(DISTINCT contract_no) AS variants
FROM manage_contract WHERE contract_no IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT contract_id) >= 2
"""


def duplicate_links(contracts: DataFrame) -> DataFrame:
    """``(contract_id, link)``: each contract's link keys; contracts sharing a key are linked."""
    by_number = contracts.where(F.col("contract_no").isNotNull()).select(
        "contract_id", F.concat(F.lit("no:"), normalized_number()).alias("link")
    )
    same_deal = contracts.where(
        F.col("customer_name").isNotNull() & F.col("contract_amount").isNotNull() & F.col("signed_date").isNotNull()
    ).select(
        "contract_id",
        F.to_json(F.struct(strip_white("customer_name").alias("n"), F.col("contract_amount").alias("a"),
                           F.to_date("signed_date").alias("d"))).alias("link"),
    )
    return by_number.unionByName(same_deal)


def duplicate_clusters(contracts: DataFrame) -> DataFrame:
    """Contracts that are probably one agreement, grouped transitively; clusters of two or more."""
    links = duplicate_links(contracts)
    # Only keys held by two or more contracts can link anything.
    shared = links.groupBy("link").agg(F.count_distinct("contract_id").alias("_n")).where(F.col("_n") >= 2).select("link")
    comps = connected_components(links.join(shared, "link", "left_semi"), node="contract_id", link="link")
    sized = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sized, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("contract_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def contract_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_clusters(read(spark, root, "manage_contract"))


def date_violations(contracts: DataFrame) -> DataFrame:
    """One row per contract and violated date rule; NULL sides and equal times never violate."""
    rules = [
        ("END_BEFORE_START", F.col("end_date") < F.col("start_date")),
        ("START_BEFORE_SIGNED", F.col("start_date") < F.col("signed_date")),
        ("SIGNED_AFTER_UPDATE", F.col("signed_date") > F.col("updated_at")),
    ]
    violated = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                        lambda x: x.isNotNull())
    return (
        contracts.select("contract_id", "signed_date", "start_date", "end_date", "updated_at", violated.alias("_v"))
        .where(F.size("_v") > 0)
        .select("contract_id", F.explode("_v").alias("rule"), "signed_date", "start_date", "end_date", "updated_at")
    )


def contract_date_violations(spark: SparkSession, root: str) -> DataFrame:
    return date_violations(read(spark, root, "manage_contract"))


CONTRACT_DATE_VIOLATIONS_SQL = """
SELECT contract_id, 'END_BEFORE_START' AS rule, signed_date, start_date, end_date, updated_at FROM manage_contract WHERE end_date < start_date
UNION ALL
SELECT contract_id, 'START_BEFORE_SIGNED', signed_date, start_date, end_date, updated_at FROM manage_contract WHERE start_date < signed_date
UNION ALL
SELECT contract_id, 'SIGNED_AFTER_UPDATE', signed_date, start_date, end_date, updated_at FROM manage_contract WHERE signed_date > updated_at
"""


def leader_name_conform(spark: SparkSession, root: str) -> DataFrame:
    """Leader names trimmed of Unicode white space, in NFC form, blanks as NULL."""
    contracts = read(spark, root, "manage_contract")
    return contracts.select("contract_id", F.col("leader_name").alias("leader_name_raw"), nfc_trim("leader_name").alias("leader_name"))


def leader_completeness(contracts: DataFrame) -> DataFrame:
    """Per department as stored: contracts, missing and blank leaders, missing share."""
    return (
        contracts.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count_if(is_missing("leader_name")).alias("missing"),
            F.count_if(is_blank("leader_name")).alias("blank"),
        )
        .withColumn("missing_rate", F.col("missing") / F.col("contracts"))
    )


def contract_leader_completeness(spark: SparkSession, root: str) -> DataFrame:
    return leader_completeness(read(spark, root, "manage_contract"))


CONTRACT_LEADER_COMPLETENESS_SQL = """
SELECT department, count(*) AS contracts,
       count(*) FILTER (WHERE leader_name IS NULL OR leader_name = '') AS missing,
       count(*) FILTER (WHERE regexp_matches(leader_name, '^\\s+$')) AS blank,
       (count(*) FILTER (WHERE leader_name IS NULL OR leader_name = '')) / count(*) AS missing_rate
FROM manage_contract GROUP BY department
"""


def without_receipts(contracts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Active contracts that no receipt references.

    The receipt side is reduced to its distinct contract ids first, so the
    contract that holds a tenth of all receipts is one row before the join.
    """
    referenced = receipts.where(F.col("contract_id").isNotNull()).select("contract_id").distinct()
    active = contracts.where(upper_trim("status") == "ACTIVE")
    return active.join(referenced, "contract_id", "left_anti").select("contract_id", "contract_no", "signed_date", "contract_amount")


def contracts_without_receipts(spark: SparkSession, root: str) -> DataFrame:
    return without_receipts(read(spark, root, "manage_contract"), read(spark, root, "receipt_base"))


CONTRACTS_WITHOUT_RECEIPTS_SQL = """
SELECT contract_id, contract_no, signed_date, contract_amount FROM manage_contract m
WHERE upper(trim(status)) = 'ACTIVE'
  AND NOT EXISTS (SELECT 1 FROM receipt_base r WHERE r.contract_id = m.contract_id)
"""


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "contract_id") -> DataFrame:
    """Contracts added, removed or changed between two versions, with the changed columns."""
    cols = [c for c in old.columns if c != key]
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols]).withColumn("_in_old", F.lit(True))
    n = new.select(key, *[F.col(c).alias(f"_n_{c}") for c in cols]).withColumn("_in_new", F.lit(True))
    j = o.join(n, key, "full_outer")
    diff = F.filter(F.array(*[F.when(~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")), F.lit(c)) for c in cols]),
                    lambda x: x.isNotNull())
    change = (
        F.when(F.col("_in_old").isNull(), "ADDED").when(F.col("_in_new").isNull(), "REMOVED")
        .when(F.size(diff) > 0, "CHANGED")
    )
    empty = F.array().cast("array<string>")
    return j.select(key, change.alias("change"), F.when(change == "CHANGED", diff).otherwise(empty).alias("columns")).where(
        F.col("change").isNotNull()
    )


def contract_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the contract table and its merged next version, before publishing."""
    old = read(spark, root, "manage_contract")
    new = merge_contract_changes(old, read(spark, root, "contract_changes"))
    return snapshot_diff(old, new)


CONTRACT_SNAPSHOT_DIFF_SQL = (
    "WITH n AS (\n" + CONTRACT_CHANGES_MERGE_SQL + "\n),\n"
    "d AS (SELECT coalesce(o.contract_id, n.contract_id) AS contract_id, o.contract_id IS NULL AS added,\n"
    "  n.contract_id IS NULL AS removed,\n"
    "  list_filter([CASE WHEN o.contract_no IS DISTINCT FROM n.contract_no THEN 'contract_no' END, CASE WHEN o.contract_name IS DISTINCT FROM n.contract_name THEN 'contract_name' END, CASE WHEN o.customer_name IS DISTINCT FROM n.customer_name THEN 'customer_name' END, CASE WHEN o.department IS DISTINCT FROM n.department THEN 'department' END, CASE WHEN o.leader_name IS DISTINCT FROM n.leader_name THEN 'leader_name' END, CASE WHEN o.signed_date IS DISTINCT FROM n.signed_date THEN 'signed_date' END, CASE WHEN o.start_date IS DISTINCT FROM n.start_date THEN 'start_date' END, CASE WHEN o.end_date IS DISTINCT FROM n.end_date THEN 'end_date' END, CASE WHEN o.contract_amount IS DISTINCT FROM n.contract_amount THEN 'contract_amount' END, CASE WHEN o.currency IS DISTINCT FROM n.currency THEN 'currency' END, CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END, CASE WHEN o.updated_at IS DISTINCT FROM n.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL) AS cols\n"
    "  FROM manage_contract o FULL OUTER JOIN n ON o.contract_id = n.contract_id)\n"
    "SELECT contract_id, CASE WHEN added THEN 'ADDED' WHEN removed THEN 'REMOVED' ELSE 'CHANGED' END AS change,\n"
    "  CASE WHEN added OR removed THEN CAST([] AS VARCHAR[]) ELSE cols END AS columns\n"
    "FROM d WHERE added OR removed OR len(cols) > 0"
)

# DuckDB: the transitive closure of the links (pairwise, for checking only).
CONTRACT_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT contract_id AS node, 'no:' || upper(trim(contract_no)) AS link FROM manage_contract WHERE contract_no IS NOT NULL
  UNION ALL
  SELECT contract_id, 'deal:' || trim(customer_name) || '|' || CAST(contract_amount AS VARCHAR) || '|' || CAST(CAST(signed_date AS DATE) AS VARCHAR)
  FROM manage_contract WHERE customer_name IS NOT NULL AND contract_amount IS NOT NULL AND signed_date IS NOT NULL),
pairs AS (SELECT DISTINCT a.node AS x, b.node AS y FROM links a JOIN links b ON a.link = b.link),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x)
SELECT x AS contract_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size
FROM reach GROUP BY x HAVING count(DISTINCT y) >= 2
"""

LEADER_NAME_CONFORM_SQL = """
SELECT contract_id, leader_name AS leader_name_raw,
       nullif(nfc_normalize(regexp_replace(leader_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')), '') AS leader_name
FROM manage_contract
"""

ALLOWED_CURRENCIES = ("CNY", "USD", "EUR")


def currency_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each disallowed currency value (NULL included) with its row count."""
    frames = [
        df.where(~F.coalesce(F.col("currency").isin(*ALLOWED_CURRENCIES), F.lit(False)))
        .groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "currency", "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def currency_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return currency_violations({t: read(spark, root, t) for t in ("manage_contract", "receipt_base")})


CURRENCY_DOMAIN_VIOLATIONS_SQL = """
SELECT 'manage_contract' AS table_name, currency, count(*) AS rows FROM manage_contract
WHERE currency IS NULL OR currency NOT IN ('CNY', 'USD', 'EUR') GROUP BY currency
UNION ALL
SELECT 'receipt_base', currency, count(*) FROM receipt_base
WHERE currency IS NULL OR currency NOT IN ('CNY', 'USD', 'EUR') GROUP BY currency
"""
