import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.operators.tables import TableExistsError, TableStore, TooWideError


def _rules(spark):
    return spark.createDataFrame(
        [(1, "a", "x"), (2, None, "y")], "rule_id bigint, table_name string, sql string"
    )


def test_create_twice_fails_and_leaves_an_empty_typed_table(spark, scratch):
    store = TableStore(spark, scratch)
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = store.create_table("t", schema)
    assert df.count() == 0 and df.schema == schema
    with pytest.raises(TableExistsError):
        store.create_table("t", schema)


def test_add_column_reads_null_and_refuses_a_name_taken_in_any_case(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("r", _rules(spark).drop("sql"))
    after = store.add_column("r", "SQL", T.StringType(), width=500)
    assert after.columns == ["rule_id", "table_name", "SQL"]
    assert after.where(F.col("SQL").isNotNull()).count() == 0
    assert store.state("r").widths["SQL"] == 500
    with pytest.raises(ValueError):
        store.add_column("r", "sql", T.StringType())


def test_rename_keeps_values_position_and_width_and_round_trips(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("r", _rules(spark).withColumnRenamed("sql", "SQL"), widths={"SQL": 500})
    renamed = store.rename_column("r", "SQL", "sql_code")
    assert renamed.columns == ["rule_id", "table_name", "sql_code"]
    assert sorted(r.sql_code for r in renamed.collect()) == ["x", "y"]
    assert store.state("r").widths == {"sql_code": 500}
    back = store.rename_column("r", "sql_code", "SQL")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, _rules(spark).collect()), key=str)


def test_rename_failures_change_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("r", _rules(spark))
    version = store.state("r").version
    with pytest.raises(ValueError):
        store.rename_column("r", "missing", "x")
    with pytest.raises(ValueError):
        store.rename_column("r", "sql", "TABLE_NAME")
    assert store.state("r").version == version


def test_a_failed_publish_leaves_the_old_version_visible(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("r", _rules(spark))
    # The cast fails at run time (ANSI), in the middle of the write.
    broken = _rules(spark).withColumn("table_name", F.col("sql").cast("int").cast("string"))
    with pytest.raises(Exception):
        store.publish("r", broken)
    assert sorted(r.sql for r in store.read("r").collect()) == ["x", "y"]


def test_appending_twice_doubles_every_row(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_table("log", _rules(spark).schema)
    store.append("log", _rules(spark))
    store.append("log", _rules(spark))
    assert store.read("log").groupBy("rule_id").count().where("count = 2").count() == 2


def test_table_functions_create_publish_add_and_rename(spark, scratch):
    from tablewarden.operators.tables import add_column, create_table, publish_table, rename_column

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    assert create_table(spark, "t", schema, scratch).count() == 0
    with pytest.raises(TableExistsError):
        create_table(spark, "t", schema, scratch)
    publish_table(spark.createDataFrame([(1, "a")], schema), "t", scratch)
    assert add_column(spark, "t", "SQL", T.StringType(), scratch, width=500).columns == ["id", "v", "SQL"]
    assert rename_column(spark, "t", "SQL", "sql_code", scratch).first().asDict() == {"id": 1, "v": "a", "sql_code": None}


def test_a_second_store_sees_the_writes_of_the_first(spark, scratch):
    first, second = TableStore(spark, scratch), TableStore(spark, scratch)
    first.publish("r", _rules(spark))
    assert second.read("r").count() == 2
    first.append("r", _rules(spark))
    assert second.read("r").count() == 4


def test_a_segment_is_appended_once_and_appends_need_no_pointer(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_table("log", _rules(spark).schema)
    for _ in range(2):
        for batch in range(3):
            assert store.append("log", _rules(spark), segment=f"stream-{batch}").count() == 2
    assert store.read("log").count() == 6 and store.has_segment("log", "stream-2") and not store.has_segment("log", "stream-3")
    assert store.state("log").version == 1 and len(glob.glob(f"{scratch}/log/versions/*.json")) == 1
    with pytest.raises(ValueError):
        store.append("log", _rules(spark), segment="../elsewhere")


def test_values_too_wide_for_an_added_column_are_refused(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("r", _rules(spark).drop("sql"))
    store.append("r", _rules(spark).drop("sql"))
    store.add_column("r", "SQL", T.StringType(), width=6)
    fits, wide = (_rules(spark).drop("sql").withColumn("SQL", F.lit(text)) for text in ("ééé", "éééx"))
    for write in (store.publish, store.append):
        with pytest.raises(TooWideError):
            write("r", wide)
    assert store.read("r").where("SQL IS NULL").count() == 4
    store.append("r", fits)
    renamed = store.rename_column("r", "SQL", "sql_code")
    assert renamed.where("sql_code IS NULL").count() == 4 and renamed.count() == 6
    with pytest.raises(TooWideError):
        store.append("r", wide.withColumnRenamed("SQL", "sql_code"))


def test_adopted_data_is_read_with_what_is_appended(spark, scratch):
    _rules(spark).write.parquet(f"{scratch}/elsewhere")
    store = TableStore(spark, f"{scratch}/store")
    assert store.adopt("r", f"{scratch}/elsewhere", _rules(spark).schema).count() == 2
    store.append("r", _rules(spark))
    assert store.read("r").count() == 4 and spark.read.parquet(f"{scratch}/elsewhere").count() == 2


def test_two_writers_cannot_publish_the_same_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("r", _rules(spark))
    state = store.state("r")
    with pytest.raises(RuntimeError):
        store._point("r", state)
