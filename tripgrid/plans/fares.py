"""What a trip costs, learnt from earlier years.

A regression tree over where, how far and at which hour a trip went.  It is
fitted to the fares' logarithms, so single absurd fares hardly move it and
every prediction is above zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.operators import filters

# A degree of longitude is this much shorter than one of latitude in New York.
_LONGITUDE_SCALE = 0.76
_FEATURES = (*(c for end in S.ENDS.values() for c in end), "distance", "detour", "hour")
_MEASURE = f"""
SELECT *, sqrt(east * east + north * north) AS distance, east + north AS detour
FROM (
    SELECT *,
        abs(pickup_longitude - dropoff_longitude) * {_LONGITUDE_SCALE} AS east,
        abs(pickup_latitude - dropoff_latitude) AS north,
        coalesce(try_cast(substring(pickup_datetime, 12, 2) AS int), -1) AS hour
    FROM __THIS__
)
"""


def priced_trips(trips: DataFrame, years: Sequence[int], box: S.Box = S.CITY_BOX) -> DataFrame:
    """The trips of some years that lie within the city."""
    dated = reduce(or_, (filters.in_year(year) for year in years))
    return trips.filter(dated & filters.valid_month() & filters.not_header() & filters.nonzero() & filters.inside_box(box=box))


def learn_fares(trips: DataFrame, path: str, low: float = S.FARE_LOW, high: float = S.FARE_HIGH) -> None:
    """Fit the model to the trips with a valid fare and save it, in place of an earlier one.

    Raises ValueError if there are none.
    """
    known = trips.filter(filters.fare_ok(low, high)).withColumn("log_fare", F.log("fare_amount"))
    if known.isEmpty():
        raise ValueError("no trip with a valid fare to learn from")
    tree = DecisionTreeRegressor(labelCol="log_fare", predictionCol="log_prediction", maxDepth=10, maxBins=128, minInstancesPerNode=10, seed=1)
    steps = [SQLTransformer(statement=_MEASURE), VectorAssembler(inputCols=list(_FEATURES), outputCol="features"), tree]
    Pipeline(stages=steps).fit(known).write().overwrite().save(path)


def predict_fares(trips: DataFrame, path: str) -> DataFrame:
    """(key, predicted_fare) for every trip, by a saved model; the trips' own fares are not read."""
    predicted = PipelineModel.load(path).transform(trips.drop("fare_amount"))
    return predicted.select("key", F.exp("log_prediction").alias("predicted_fare"))
