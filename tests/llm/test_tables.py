"""Helpers that the corpus operators share."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from quarry.llm.tables import bound_batches

OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_python_gets_long_rows_in_small_batches(spark):
    session = spark.newSession()
    bound_batches(session)
    assert session.conf.get(OPTION) == "4m"

    @F.pandas_udf("long")
    def batch_rows(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    texts = session.range(0, 5000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    sizes = texts.select(batch_rows("text").alias("n")).agg(F.count("*").alias("rows"), F.max("n").alias("most")).first()
    assert sizes["rows"] == 5000 and sizes["most"] < 2500


def test_a_bound_set_by_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(OPTION, "1m")
    bound_batches(session)
    assert session.conf.get(OPTION) == "1m"
