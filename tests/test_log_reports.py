import pandas as pd

from tablewarden.plans import checklog
from tablewarden.plans.common import read
from tests.conftest import DATA


def _log_by_check(spark, folder):
    pdf = read(spark, f"{DATA}/{folder}", "check_status").toPandas().drop_duplicates()
    pdf["rule_id"] = pd.to_numeric(pdf.error_notes.str.extract(r"^rule ([0-9]+):", expand=False), errors="coerce")
    return pdf[pdf.rule_id.notna()]


def test_fail_streaks_match_brute_force(spark):
    got = {(r.db_environment, r.rule_id, r.streak_start): (r.streak_end, r.runs, r.open)
           for r in checklog.check_fail_streaks(spark, f"{DATA}/odd").collect()}
    expected = {}
    for (env, rid), g in _log_by_check(spark, "odd").groupby(["db_environment", "rule_id"]):
        g = g.sort_values(["checking_time", "check_result", "error_notes", "table_name", "check_type"], na_position="first")
        fails = [(str(x).strip().upper() == "FAIL") if x is not None else False for x in g.check_result]
        times = list(g.checking_time)
        i = 0
        while i < len(fails):
            if fails[i]:
                j = i
                while j + 1 < len(fails) and fails[j + 1]:
                    j += 1
                expected[(env, int(rid), times[i].to_pydatetime())] = (times[j].to_pydatetime(), j - i + 1, j == len(fails) - 1)
                i = j + 1
            else:
                i += 1
    assert got == expected


def test_flapping_matches_brute_force(spark):
    got = {(r.db_environment, r.rule_id): (r.runs, r.changes) for r in checklog.check_flapping(spark, f"{DATA}/odd").collect()}
    expected = {}
    pdf = _log_by_check(spark, "odd")
    pdf = pdf[pdf.check_result.notna()].copy()
    pdf["r"] = pdf.check_result.str.strip().str.upper()
    for (env, rid), g in pdf.groupby(["db_environment", "rule_id"]):
        g = g.sort_values(["checking_time", "r", "error_notes", "table_name", "check_type"], na_position="first")
        rs = list(g.r)
        changes = sum(1 for a, b in zip(rs, rs[1:]) if a != b)
        if len(rs) >= 10 and changes / (len(rs) - 1) >= 0.3:
            expected[(env, int(rid))] = (len(rs), changes)
    assert got == expected


def test_archive_rewrites_only_the_folders_it_writes(spark, scratch):
    from pyspark.sql import functions as F

    log = read(spark, f"{DATA}/odd", "check_status")
    path = f"{scratch}/archive"
    checklog.write_archive(log, path)
    one = checklog.archive_folders(log).where((F.col("env") == "prod") & (F.col("month") == "2021-01")).drop("env", "month")
    assert one.count() > 3
    checklog.write_archive(one.limit(3), path)
    back = checklog.read_archive(spark, path)
    untouched = back.where(~((F.col("env") == "prod") & (F.col("month") == "2021-01"))).count()
    others = checklog.archive_folders(log).where(~((F.col("env") == "prod") & (F.col("month") == "2021-01"))).count()
    assert untouched == others
    assert back.where((F.col("env") == "prod") & (F.col("month") == "2021-01")).count() == 3


def test_violation_anomalies_match_exact_median_and_mad(spark):
    import datetime as dt
    import statistics

    from tablewarden.sources.schemas import CHECK_STATUS

    t0 = dt.datetime(2024, 1, 1)
    counts = {7: [10, 11, 9, 10, 12, 10, 11, 95, 10, 9], 8: [0] * 9 + [3], 9: [5, 6, 400]}
    rows = []
    for rid, series in counts.items():
        for i, n in enumerate(series):
            at = t0 + dt.timedelta(days=i)
            rows.append(("PROD ", "t", "SQL", "FAIL", f"rule {rid}: {n} rows", at))
            rows.append(("prod", "t", "SQL", "FAIL", f"rule {rid}: {n} rows", at))  # same run, another spelling
    rows.append(("prod", "t", "SQL", "ERROR", "rule 7: PARSE_SYNTAX_ERROR", t0 + dt.timedelta(days=30)))
    got = {(r.rule_id, r.checking_time) for r in checklog.violation_anomalies(spark.createDataFrame(rows, CHECK_STATUS)).collect()}
    expected = set()
    for rid, series in counts.items():
        m = statistics.median_low(series)
        mad = statistics.median_low([abs(x - m) for x in series])
        for i, n in enumerate(series):
            score = (n - m) / (1.4826 * mad) if mad > 0 else (float("inf") if n != m else 0.0)
            if abs(score) > 3.5:
                expected.add((rid, t0 + dt.timedelta(days=i)))
    assert got == expected
    assert (7, t0 + dt.timedelta(days=7)) in got and (8, t0 + dt.timedelta(days=9)) in got
