import pytest
from pyspark.sql import types as T

from tablewarden.sources.links import Link, conform_declared, jdbc_options, scan_linked


def test_a_link_reads_with_the_declared_schema(spark, scratch):
    # contract_id stored as text: the declared bigint must not be silently reinterpreted.
    spark.createDataFrame([("x1", "a")], "contract_id string, leader_name string").write.parquet(
        f"{scratch}/manage_contract.parquet")
    link = Link("warehouse", scratch)
    with pytest.raises(Exception):
        scan_linked(spark, "manage_contract", link).collect()


def test_a_link_reads_missing_declared_columns_as_null(spark, scratch):
    spark.createDataFrame([(1, "a")], "contract_id bigint, leader_name string").write.parquet(
        f"{scratch}/manage_contract.parquet")
    df = scan_linked(spark, "manage_contract", Link("warehouse", scratch))
    assert len(df.columns) == 13 and df.first().contract_id == 1 and df.first().status is None


def test_jdbc_options_split_the_key_range_and_let_the_link_decide():
    link = Link("bidw", "jdbc:postgresql://host/db", format="jdbc", options={"user": "reader", "fetchsize": 5000})
    plain = {"url": "jdbc:postgresql://host/db", "dbtable": "t_receipt_base", "preferTimestampNTZ": "true", "user": "reader", "fetchsize": "5000"}
    assert jdbc_options("t_receipt_base", link) == plain
    split = jdbc_options("t_receipt_base", link, "receipt_id", 0, 10**12, 64)
    assert split == plain | {"partitionColumn": "receipt_id", "lowerBound": "0", "upperBound": "1000000000000", "numPartitions": "64"}
    with pytest.raises(ValueError):
        jdbc_options("t_receipt_base", link, "receipt_id", 0)


def test_rows_of_a_database_get_the_declared_names_and_types(spark):
    declared = T.StructType([T.StructField("contract_id", T.LongType()), T.StructField("leader_name", T.StringType())])
    rows = spark.createDataFrame([("x", 7, "Li")], "EXTRA string, CONTRACT_ID int, LEADER_NAME string")
    assert conform_declared(rows, declared, "t").schema == declared
    with pytest.raises(ValueError, match="leader_name"):
        conform_declared(rows.drop("LEADER_NAME"), declared, "t")
