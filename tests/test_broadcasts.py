"""Check that DataFrames that grow with the input are never broadcast, despite low size estimates."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from linewise.logs.yards import read_preambles
from linewise.operators.joins import hash_salt, salted_join
from linewise.session import checkpoint


@pytest.mark.parametrize(
    ("how", "n_rows"), [("inner", 200), ("semi", 200), ("left", 300)]
)
def test_salted_join_broadcasts_neither_side(spark, how, n_rows):
    items = explode(sequence(lit(1), lit(100))).alias("item")
    exploded_df = checkpoint(spark.range(3).select("id", items))

    joined_df = salted_join(exploded_df, spark.range(2), ["id"], hash_salt("item"), how)

    assert len(joined_df.collect()) == n_rows
    assert "Broadcast" not in joined_df._jdf.queryExecution().simpleString()


def test_preambles_are_not_broadcast(spark):
    rows = [("site", seq, text) for seq, text in enumerate(["[A] [B]", " 1   2 ", ""])]
    preambles_df = read_preambles(
        spark.createDataFrame(rows, "log_id string, seq long, line string")
    )

    assert [row.as_of for row in preambles_df.collect()] == [2]
    assert "Broadcast" not in preambles_df._jdf.queryExecution().simpleString()
