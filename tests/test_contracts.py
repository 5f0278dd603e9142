import datetime as dt

from tablewarden.plans.contracts import contract_history, leader_completeness, merge_contract_changes, snapshot_diff
from tablewarden.functions.text import nfc_trim
from tablewarden.sources.schemas import CONTRACT_CHANGES, MANAGE_CONTRACT

T0 = dt.datetime(2022, 1, 1)


def _contract(i, leader, dept="d"):
    v = {"contract_id": i, "leader_name": leader, "department": dept, "customer_name": "c", "updated_at": T0}
    return tuple(v.get(f.name) for f in MANAGE_CONTRACT.fields)


def test_leader_names_are_trimmed_normalized_and_blank_is_null(spark):
    # Made-up names: decomposed accents, ideographic and no-break spaces.
    names = ["  José ", "　王伟　", " ", "", None, "Ann  Lee"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(nfc_trim("n").alias("c")).collect()]
    assert got == ["José", "王伟", None, None, None, "Ann  Lee"]
    again = spark.createDataFrame([(g,) for g in got], "n string").select(nfc_trim("n").alias("c"))
    assert [r.c for r in again.collect()] == got


def test_completeness_counts_missing_and_blank(spark):
    df = spark.createDataFrame([_contract(1, None), _contract(2, ""), _contract(3, "  "), _contract(4, "x"), _contract(5, None, None)], MANAGE_CONTRACT)
    got = {r.department: (r.contracts, r.missing, r.blank) for r in leader_completeness(df).collect()}
    assert got == {"d": (4, 2, 1), None: (1, 1, 0)}


def _change(seq, cid, op, leader, at):
    v = {"change_seq": seq, "contract_id": cid, "op": op, "leader_name": leader, "changed_at": at}
    return tuple(v.get(f.name) for f in CONTRACT_CHANGES.fields)


def test_merge_uses_change_time_not_feed_order(spark):
    contracts = spark.createDataFrame([_contract(1, "a"), _contract(2, "b")], MANAGE_CONTRACT)
    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    changes = spark.createDataFrame(
        [_change(1, 1, "update", "newer", t2), _change(2, 1, "UPDATE", "older", t1), _change(3, 2, "DELETE", None, t1),
         _change(4, 3, "INSERT", "", t1), _change(5, 4, "delete", None, t1)],
        CONTRACT_CHANGES,
    )
    merged = {r.contract_id: r for r in merge_contract_changes(contracts, changes).collect()}
    assert set(merged) == {1, 3}
    assert merged[1].leader_name == "newer" and merged[1].updated_at == t2 and merged[1].customer_name == "c"
    assert merged[3].leader_name == "" and merged[3].customer_name is None
    diff = {r.contract_id: (r.change, r.columns) for r in snapshot_diff(contracts, merge_contract_changes(contracts, changes)).collect()}
    assert diff == {1: ("CHANGED", ["leader_name", "updated_at"]), 2: ("REMOVED", []), 3: ("ADDED", [])}
    versions = sorted((r.contract_id, r.version, r.deleted) for r in contract_history(contracts, changes).collect())
    assert versions == [(1, 0, False), (1, 1, False), (1, 2, False), (2, 0, False), (2, 1, True), (3, 1, False), (4, 1, True)]
