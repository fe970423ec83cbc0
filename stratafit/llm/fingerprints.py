"""Find fingerprints that occur in multiple documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stratafit.execution import materialize
from stratafit.operators.joins import SaltedJoin


def find_shared_fingerprints(
    fingerprints_df: DataFrame, id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the rows whose ``fingerprint`` occurs with more than one distinct ``id_col`` value.

    Adds the fingerprint's ``count``, its smallest id as ``first``, and ``extra_aggs``. To handle
    skew, hot fingerprints are partially aggregated before the shuffle and salted in the join.
    ``fingerprints_df`` is read twice.
    """
    stats_df = fingerprints_df.groupBy("fingerprint").agg(
        count("*").alias("count"),
        F.min(id_col).alias("first"),
        F.max(id_col).alias("last"),
        *extra_aggs,
    )
    shared_df = materialize(stats_df.filter("first < last").drop("last"))
    return SaltedJoin.from_counts(shared_df, "fingerprint")(
        fingerprints_df, shared_df, ["fingerprint"]
    )
