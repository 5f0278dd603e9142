"""Checks that learn what is normal from the data itself.

* ``budget_profit_outliers`` learns each contract's usual budget profit
  (median and median absolute deviation, from Spark's approximate
  percentiles with a map-side partial step, so the contract that holds a
  tenth of all receipts is summarised, not gathered) and each department's,
  and flags receipts far from either, with the size of the group compared.
* ``contract_duplicate_matching`` learns to recognise one agreement entered
  twice with typos.  Candidate pairs share two things that a typo elsewhere
  leaves alone, such as the signing day and the number without one of its
  characters, wherever the typo is; see :func:`candidate_pairs`.  A logistic
  regression is trained on pairs Spark derives from the table: each contract
  against a copy of itself with typos in name, number and amount (matches)
  and against its neighbours in sorted order (non-matches); its accuracy is
  measured on held-out pairs.  Its joins are merge joins: both sides grow with
  the table, and Spark's size estimates miss rows that ``explode`` adds, so it
  would broadcast more than a driver holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.ordered import sequence_within_key
from tablewarden.plans.common import read
from tablewarden.session import ensure_checkpoint_dir

ROBUST = 1.4826


def robust_baseline(values: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per ``key``: ``n``, ``median`` and ``mad`` of ``value`` (approximate percentiles)."""
    med = values.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, 0.5, accuracy).alias("median"))
    dev = values.join(med, key).select(key, F.abs(F.col(value) - F.col("median")).alias("_d"))
    return med.join(dev.groupBy(key).agg(F.percentile_approx("_d", 0.5, accuracy).alias("mad")), key)


def profit_outliers(receipts: DataFrame, contracts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Receipts whose budget profit is far from the usual one of their contract or department.

    A receipt has one row for each ``level`` at which it stands out.  ``group_receipts`` is the
    number of receipts that the baseline rests on, by which readers can weigh it.
    """
    r = (
        receipts.where(F.col("budget_profit").isNotNull() & ~F.isnan("budget_profit"))
        .select("receipt_id", "contract_id", "budget_profit")
        .join(contracts.select("contract_id", "department"), "contract_id", "left")
        .withColumn("_dept", F.coalesce("department", F.lit("(none)")))
    )
    score = (F.col("budget_profit") - F.col("median")) / (F.lit(ROBUST) * F.col("mad"))
    levels = [
        r.join(robust_baseline(r.where(F.col(key).isNotNull()), key, "budget_profit").where("mad > 0"), key)
        .select("receipt_id", "contract_id", "department", "budget_profit", F.lit(level).alias("level"),
                F.col("n").alias("group_receipts"), F.col("median").alias("median_profit"), "mad", score.alias("score"))
        for level, key in (("contract", "contract_id"), ("department", "_dept"))
    ]
    return reduce(DataFrame.unionByName, levels).where(F.abs("score") > threshold)


def budget_profit_outliers(spark: SparkSession, root: str) -> DataFrame:
    return profit_outliers(read(spark, root, "receipt_base"), read(spark, root, "manage_contract"))


# -- fuzzy duplicate matching ----------------------------------------------------------------------
FEATURES = ["number_sim", "name_sim", "amount_close", "day_close", "number_missing", "name_missing"]


def matching_keys(contracts: DataFrame) -> DataFrame:
    """Normalised fields compared by the matcher."""
    return contracts.select(
        "contract_id",
        F.regexp_replace(F.upper("contract_no"), "[^A-Z0-9]", "").alias("num"),
        F.lower(F.regexp_replace(F.trim("customer_name"), r"\s+", " ")).alias("name"),
        F.col("contract_amount").cast("double").alias("amt"),
        F.to_date("signed_date").alias("day"),
    )


#: Members up to which all contracts of a group are compared.
GROUP = 32


def _parts() -> dict[str, Column]:
    """What two entries of one contract may share: hashes of its fields and their halves, NULL if unknown."""
    half = F.ceil(F.length("name") / 2).cast("int")
    values = {
        "number": F.col("num"), "day": F.col("day"), "amount": F.col("amt"),
        "name_head": F.substring(F.col("name"), F.lit(1), half - 1), "name_tail": F.substring(F.col("name"), half + 2, F.length("name")),
    }
    return {k: F.when(v.isNotNull() & (v.cast("string") != ""), F.xxhash64(F.lit(k), v)) for k, v in values.items()}


def candidate_pairs(keys: DataFrame, most: int = GROUP) -> DataFrame:
    """Pairs ``(a < b)`` of contracts that may be one agreement.

    They share the number but for one character and the day or the amount, or
    two of day, amount and half a name, or the whole number.  A number with one
    character changed, left out, doubled or swapped still equals the other one
    once the right character of each is left out.

    A group that shares such a key is compared whole if it has at most ``most``
    members.  Larger ones are split by each further thing that members share,
    twice if need be.  Where even that leaves many, each is compared with the
    next in the order of numbers and of names, and with the first: no member
    goes without a partner, and no task or pair count grows with the square of a
    group.
    """
    parts = _parts()
    n = F.length("num")
    shortened = F.when(n > 1, F.array_distinct(F.transform(F.sequence(F.lit(1), F.least(n, F.lit(64))), lambda i: F.xxhash64(
        F.concat(F.substring(F.col("num"), F.lit(1), i - 1), F.substring(F.col("num"), i + 1, n))))))
    k = keys.select("contract_id", "num", "name", F.array(*parts.values()).alias("parts"), shortened.alias("near"), *[p.alias(f"p_{c}") for c, p in parts.items()])

    def both(*columns: str) -> Column:
        """A key that is NULL unless all its columns are known."""
        known = reduce(lambda x, y: x & y, [F.col(f"p_{c}").isNotNull() for c in columns])
        return F.when(known, F.xxhash64(*[f"p_{c}" for c in columns]))

    fixed = F.array(
        both("number"), both("day", "amount"), both("day", "name_head"), both("day", "name_tail"), both("amount", "name_head"), both("amount", "name_tail"),
    )
    numbered = [F.coalesce(F.when(F.col(f"p_{c}").isNotNull(), F.transform("near", _with(f"p_{c}"))), F.array().cast("array<bigint>")) for c in ("day", "amount")]
    rows = k.select("contract_id", "num", "name", "parts", F.explode(F.array_distinct(F.concat(fixed, *numbered))).alias("key")).where("key IS NOT NULL")

    ensure_checkpoint_dir(keys.sparkSession)
    pairs = []
    for level in range(3):
        rows = rows.checkpoint()
        sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").hint("merge")
        small = rows.select("key", "contract_id").join(sizes.where(F.col("members") <= most), "key")
        groups = small.groupBy("key").agg(F.sort_array(F.collect_list("contract_id")).alias("ids"))
        pairs.append(groups.select(F.explode(_pairs_of("ids")).alias("pair")).select("pair.*").where("a < b"))
        rows = rows.join(sizes.where(F.col("members") > most).select("key"), "key")
        if level < 2:
            further = F.filter(F.transform("parts", _with("key")), lambda x: x.isNotNull())
            rows = rows.select("contract_id", "num", "name", "parts", F.explode(F.array_distinct(further)).alias("key"))
    for order in ("num", "name"):
        placed = sequence_within_key(rows.select("key", "contract_id", order), ["key"], [order, "contract_id"], lag=["contract_id"], first=["contract_id"])
        others = placed.select("contract_id", F.explode(F.array("_lag_contract_id", "_first_contract_id")).alias("other")).where("other != contract_id")
        pairs.append(others.select(F.least("contract_id", "other").alias("a"), F.greatest("contract_id", "other").alias("b")))
    return reduce(DataFrame.unionByName, pairs).distinct()


def _pairs_of(ids: str) -> Column:
    """All pairs ``(a, b)`` of an array's members, ``a`` before ``b``."""
    later = lambda a, i: F.transform(F.slice(ids, i + 2, F.size(ids)), lambda b: F.struct(a.alias("a"), b.alias("b")))
    return F.flatten(F.transform(ids, later))


def _with(column: str):
    """Combine each hash of an array with ``column``; NULL stays."""
    return lambda h: F.when(h.isNotNull(), F.xxhash64(h, F.col(column)))


def neighbour_pairs(keys: DataFrame, width: int = 4) -> DataFrame:
    """Candidate pairs ``(a < b)``: each contract and its next ``width`` neighbours per ordering.

    Orderings: by normalised number, and by name then signing day.  Global
    positions come from :func:`sequence_within_key` (range partitions, no
    single task per block); neighbours are an equi-join on position offsets,
    so every contract has at most ``2 * width`` candidates per ordering.
    """
    orders = [["num", "contract_id"], ["name", "day", "contract_id"]]
    pairs = []
    for order in orders:
        positioned = sequence_within_key(keys.select(*dict.fromkeys(["contract_id", *order])), [], order).select("contract_id", "_pos")
        ahead = positioned.select(
            F.col("contract_id").alias("other"),
            F.explode(F.array(*[F.col("_pos") - k for k in range(1, width + 1)])).alias("_pos"),
        )
        pairs.append(positioned.join(ahead.hint("merge"), "_pos").select(
            F.least("contract_id", "other").alias("a"), F.greatest("contract_id", "other").alias("b")
        ))
    return reduce(DataFrame.unionByName, pairs).distinct()


def _similarity(x: str, y: str):
    longest = F.greatest(F.length(x), F.length(y))
    return F.when(longest > 0, F.lit(1.0) - F.levenshtein(x, y) / longest)


def pair_features(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Similarity features of ``pairs`` (``a, b``); ``left`` and ``right`` carry the matching keys of ``a`` and ``b``."""
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns]).hint("merge")
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns]).hint("merge")
    return pairs.join(l, F.col("a") == F.col("l_contract_id")).join(r, F.col("b") == F.col("r_contract_id")).select(
        F.col("l_contract_id").alias("contract_id_a"), F.col("r_contract_id").alias("contract_id_b"),
        F.coalesce(_similarity("l_num", "r_num"), F.lit(0.0)).alias("number_sim"),
        F.coalesce(_similarity("l_name", "r_name"), F.lit(0.0)).alias("name_sim"),
        F.coalesce(F.lit(1.0) - F.least(F.lit(1.0), F.abs(F.col("l_amt") - F.col("r_amt"))
                                        / F.greatest(F.abs("l_amt"), F.abs("r_amt"), F.lit(1.0)) * 20), F.lit(0.0)).alias("amount_close"),
        F.coalesce(F.lit(1.0) - F.least(F.lit(1.0), F.abs(F.datediff("l_day", "r_day")) / F.lit(30.0)), F.lit(0.0)).alias("day_close"),
        (F.col("l_num").isNull() | F.col("r_num").isNull()).cast("double").alias("number_missing"),
        (F.col("l_name").isNull() | F.col("r_name").isNull()).cast("double").alias("name_missing"),
    )


def _typo(c: str, seed: int):
    """Drop one character at a random position (keeps NULL)."""
    pos = (F.floor(F.rand(seed) * F.greatest(F.length(c), F.lit(1))) + 1).cast("int")
    return F.when(F.length(c) > 1, F.concat(F.substring(c, F.lit(1), pos - 1), F.substring(c, pos + 1, 1 << 20))).otherwise(F.col(c))


def training_pairs(keys: DataFrame, neighbours: DataFrame, seed: int = 17) -> DataFrame:
    """Labelled pairs derived from the table: typo copies (1) and neighbour pairs (0)."""
    copies = keys.select(
        "contract_id", _typo("num", seed).alias("num"), _typo("name", seed + 1).alias("name"),
        (F.col("amt") * (F.lit(1.0) + (F.rand(seed + 2) - 0.5) / 50)).alias("amt"),
        F.date_add("day", (F.rand(seed + 3) * 3).cast("int")).alias("day"),
    )
    same = keys.select(F.col("contract_id").alias("a"), F.col("contract_id").alias("b"))
    return pair_features(same, keys, copies).withColumn("label", F.lit(1.0)).unionByName(
        pair_features(neighbours, keys, keys).withColumn("label", F.lit(0.0))
    )


def train_matcher(train: DataFrame):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    return LogisticRegression(maxIter=50, regParam=0.01).fit(assembled)


def score_pairs(model, pairs: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pairs)
    return model.transform(assembled).withColumn("match_probability", vector_to_array("probability")[1])


def match_duplicates(contracts: DataFrame, threshold: float = 0.5, seed: int = 17) -> tuple[DataFrame, float]:
    """Matched contract pairs and the matcher's accuracy on held-out labelled pairs."""
    # Checkpointed to the shared folder, so that a lost executor changes neither pairs nor labels.
    ensure_checkpoint_dir(contracts.sparkSession)
    keys = matching_keys(contracts).checkpoint()
    labelled = training_pairs(keys, neighbour_pairs(keys), seed).checkpoint()
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = train_matcher(train)
    checked = score_pairs(model, held_out)
    accuracy = checked.select(F.avg(((F.col("match_probability") >= threshold).cast("double") == F.col("label")).cast("double"))).first()[0]
    scored = score_pairs(model, pair_features(candidate_pairs(keys), keys, keys))
    matches = scored.where(F.col("match_probability") >= threshold).select(
        "contract_id_a", "contract_id_b", "match_probability", "number_sim", "name_sim", "amount_close", "day_close"
    )
    return matches.checkpoint(), accuracy


def contract_duplicate_matching(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of contracts the learned matcher takes for one agreement, with its held-out accuracy."""
    matches, accuracy = match_duplicates(read(spark, root, "manage_contract"))
    return matches.withColumn("held_out_accuracy", F.lit(accuracy))
