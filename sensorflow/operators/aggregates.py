"""A user's own aggregate, given as plain Python functions.

An aggregate that can merge states is worked out in two steps: each share of a
key's rows gives a state, and the states of a key are merged.  A hot key is
then spread over as many tasks as there are shares.  The same two functions
serve DataFrame calls and, once registered, SQL.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import ship_package


@dataclass(frozen=True)
class UserAggregate:
    """An aggregate over the non-null values of a column.

    ``start`` is the state before the first value, ``step`` the state after one
    more, and ``result`` the outcome.  ``merge`` joins the states of two sets of
    rows; without it all rows of a key are stepped through in one task.
    ``returns`` is the SQL type of the result.  States must not be changed in
    place.
    """

    start: Any
    step: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any] | None = None
    returns: str = "double"

    def of_values(self):
        """The aggregate as a function of values."""
        def whole(values: pd.Series) -> object:
            return self.result(reduce(self.step, values.dropna().tolist(), self.start))

        return F.pandas_udf(whole, self.returns)

    def states(self):
        """The state of a share of the rows, as a function of its values."""
        def state(values: pd.Series) -> bytes:
            return pickle.dumps(reduce(self.step, values.dropna().tolist(), self.start))

        return F.pandas_udf(state, "binary")

    def of_states(self):
        """The aggregate as a function of the states of all shares."""
        def merged(states: pd.Series) -> object:
            return self.result(reduce(self.merge, map(pickle.loads, states)))

        return F.pandas_udf(merged, self.returns)


def aggregate_by(df: DataFrame, keys: list[str], value: str, aggregate: UserAggregate, name: str) -> DataFrame:
    """``aggregate`` of ``value`` for each key, as column ``name``."""
    ship_package(df.sparkSession)
    if not aggregate.merge:
        return df.groupBy(*keys).agg(aggregate.of_values()(value).alias(name))
    shares = df.select(*keys, value, F.spark_partition_id().alias("_share"))
    states = shares.groupBy(*keys, "_share").agg(aggregate.states()(value).alias("_state"))
    return states.groupBy(*keys).agg(aggregate.of_states()("_state").alias(name))


def register_aggregate(spark: SparkSession, name: str, aggregate: UserAggregate) -> None:
    """Make an aggregate callable from SQL.

    ``name(value)`` aggregates values.  If the aggregate merges states,
    ``name_state(value)`` gives the state of a group and ``name_merge(state)`` the
    aggregate of several groups, so that a query can spread hot keys::

        SELECT k, f_merge(s) FROM (SELECT k, f_state(v) AS s FROM t GROUP BY k, share) GROUP BY k
    """
    ship_package(spark)
    spark.udf.register(name, aggregate.of_values())
    if aggregate.merge:
        spark.udf.register(f"{name}_state", aggregate.states())
        spark.udf.register(f"{name}_merge", aggregate.of_states())
