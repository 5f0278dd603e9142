import random
import statistics

from tablewarden.plans.learned import candidate_pairs, match_duplicates, profit_outliers
from tablewarden.plans.common import read
from tablewarden.sources.schemas import MANAGE_CONTRACT, RECEIPT_BASE
from tests.conftest import DATA


def _receipt(rid, cid, profit):
    v = {"receipt_id": rid, "contract_id": cid, "budget_profit": profit}
    return tuple(v.get(f.name) for f in RECEIPT_BASE.fields)


def _contract(cid, dept):
    v = {"contract_id": cid, "department": dept}
    return tuple(v.get(f.name) for f in MANAGE_CONTRACT.fields)


def test_profit_outliers_match_exact_median_and_mad(spark):
    rng = random.Random(5)
    rows, rid = [], 0
    for cid, n in [(1, 400), (2, 30), (3, 3)]:
        for _ in range(n):
            rid += 1
            rows.append(_receipt(rid, cid, round(rng.gauss(100, 10), 2)))
    rows += [_receipt(9001, 1, 500.0), _receipt(9002, 2, -300.0), _receipt(9003, 3, 900.0),
             _receipt(9004, 1, None), _receipt(9005, 1, float("nan")), _receipt(9006, None, 1e6)]
    receipts = spark.createDataFrame(rows, RECEIPT_BASE)
    contracts = spark.createDataFrame([_contract(1, "a"), _contract(2, "a"), _contract(3, "a")], MANAGE_CONTRACT)
    got = {(r.level, r.receipt_id, r.group_receipts) for r in profit_outliers(receipts, contracts).collect()}

    def flagged(values, v):
        m = statistics.median_low(values)
        mad = statistics.median_low([abs(x - m) for x in values])
        return mad > 0 and abs(v - m) / (1.4826 * mad) > 3.5

    present = [r for r in rows if r[5] is not None and r[5] == r[5]]
    by_contract, by_dept = {}, {}
    dept = {1: "a", 2: "a", 3: "a", None: "(none)"}
    for r in present:
        if r[1] is not None:
            by_contract.setdefault(r[1], []).append(r[5])
        by_dept.setdefault(dept[r[1]], []).append(r[5])
    expected = set()
    for r in present:
        for level, group in (("contract", by_contract.get(r[1], [])), ("department", by_dept[dept[r[1]]])):
            if group and flagged(group, r[5]):
                expected.add((level, r[0], len(group)))
    assert {("contract", 9001, 401), ("contract", 9002, 31), ("department", 9003, 436)} <= got
    assert got == expected


def test_matcher_is_accurate_on_held_out_pairs(spark):
    matches, accuracy = match_duplicates(read(spark, f"{DATA}/sf0.001", "manage_contract"))
    assert accuracy > 0.9
    assert matches.where("contract_id_a >= contract_id_b").count() == 0


def test_neighbour_pairs_are_the_next_positions_in_each_ordering(spark):
    import datetime as dt

    from tablewarden.plans.learned import neighbour_pairs

    d = dt.date(2024, 1, 1)
    rows = [(i, f"N{i % 7:03d}", f"name{i % 5}", 1.0, d) for i in range(1, 30)] + [(99, None, None, None, None)]
    keys = spark.createDataFrame(rows, "contract_id bigint, num string, name string, amt double, day date")
    got = {tuple(r) for r in neighbour_pairs(keys, width=2).collect()}
    expected = set()
    for order in (lambda r: (r[1] is not None, r[1] or "", r[0]), lambda r: (r[2] is not None, r[2] or "", r[4] or d, r[0])):
        ids = [r[0] for r in sorted(rows, key=order)]
        for i in range(len(ids)):
            for k in (1, 2):
                if i + k < len(ids):
                    expected.add((min(ids[i], ids[i + k]), max(ids[i], ids[i + k])))
    assert got == expected


def _typed_again(text, rng, third):
    """``text`` with one made-up typo in its first, middle or last third."""
    at = min(len(text) - 2, len(text) * third // 3 + rng.randrange(max(1, len(text) // 3)))
    return rng.choice([
        text[:at] + rng.choice("QXZ789") + text[at + 1 :], text[:at] + text[at + 1 :], text[: at + 1] + text[at:], text[:at] + text[at + 1] + text[at] + text[at + 2 :],
    ])


def test_duplicates_are_found_wherever_the_typo_is(spark):
    contracts = read(spark, f"{DATA}/sf0.001", "manage_contract")
    rng, planted = random.Random(11), []
    whole = [r for r in contracts.collect() if r.contract_no and len(r.contract_no) > 8 and r.customer_name and len(r.customer_name) > 8 and r.signed_date and r.contract_amount]
    for i, r in enumerate(rng.sample(whole, min(150, len(whole)))):
        copy = r.asDict() | {"contract_id": 10**15 + i, "contract_no": _typed_again(r.contract_no, rng, i % 3), "customer_name": _typed_again(r.customer_name, rng, i // 3 % 3)}
        planted.append((r.contract_id, tuple(copy[f.name] for f in MANAGE_CONTRACT.fields)))
    both = contracts.unionByName(spark.createDataFrame([p for _, p in planted], MANAGE_CONTRACT))
    matches, accuracy = match_duplicates(both)
    found = {(r.contract_id_a, r.contract_id_b) for r in matches.collect()}
    hits = [(a, p[0]) in found for a, p in planted]
    assert accuracy > 0.9 and all(sum(hits[k::3]) >= 0.95 * len(hits[k::3]) for k in range(3))


def test_large_groups_are_split_and_nobody_goes_without_a_partner(spark):
    import datetime as dt

    day = dt.date(2024, 1, 1)
    # One customer with 600 contracts of one day and price; each number is entered twice, the second time with a typo.
    numbers = [f"HT{i * 7919 % 100_003:06d}{i:04d}" for i in range(300)]
    rows = [(i, n, "one customer", 5.0, day) for i, n in enumerate(numbers)] + [(1000 + i, n[:3] + "X" + n[4:], "one customer", 5.0, day) for i, n in enumerate(numbers)]
    rows += [(5000, None, None, None, None), (5001, None, None, None, None)]
    keys = spark.createDataFrame(rows, "contract_id bigint, num string, name string, amt double, day date")
    pairs = {tuple(r) for r in candidate_pairs(keys, most=8).collect()}
    assert all((i, 1000 + i) in pairs for i in range(300))
    assert {x for p in pairs for x in p} == {r[0] for r in rows[:-2]} and len(pairs) < 20 * len(rows)
