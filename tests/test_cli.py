from tablewarden.__main__ import main
from tablewarden.operators.tables import TableStore
from tests.conftest import DATA


def test_check_run_then_resume_appends_one_run(spark, scratch, capsys):
    root = f"{DATA}/sf0.001"
    args = ["--root", root, "--store", scratch, "--environment", "cli", "--at", "2024-05-01 00:00:00"]
    assert main(["check-run", *args]) == 0
    assert main(["resume", *args]) == 0
    out = capsys.readouterr().out
    assert "check-run cli at 2024-05-01 00:00:00" in out and "resume cli" in out
    log = TableStore(spark, scratch).read("check_status")
    rules = spark.read.parquet(f"{root}/check_rules.parquet").count()
    assert log.where("db_environment = 'cli'").count() == rules


def test_validate_lists_broken_rules(spark, capsys):
    assert main(["validate", "--root", f"{DATA}/sf0.001"]) == 1
    assert "NOT_A_QUERY" in capsys.readouterr().out
