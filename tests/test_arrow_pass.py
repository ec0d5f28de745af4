"""Row-by-row Python passes over pages."""

from pyspark.sql import types as T

from courtline.functions.arrow_pass import ROWS_AT_ONCE, python_pass
from courtline.session import BATCH_BYTES


def test_a_pass_holds_few_results_at_a_time(spark):
    class Result(dict):
        alive = 0

        def __init__(self, **values):
            super().__init__(**values)
            Result.alive += 1

        def __del__(self):
            Result.alive -= 1

    def count(_):
        result = Result(held=0)
        result["held"] = Result.alive
        return result

    rows = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('x', 1000) as text")
    found = python_pass(rows, count, ["text"], ["id"], T.StructType([T.StructField("held", T.IntegerType())])).collect()
    assert [r["id"] for r in found] == list(range(3000))
    assert max(r["held"] for r in found) <= 2 * ROWS_AT_ONCE
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")) <= BATCH_BYTES
