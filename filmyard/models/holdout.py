"""Train/test split that holds out the latest delivery for evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_by_latest_delivery(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all earlier deliveries as the training set and the latest as the test set."""
    (latest_delivery,) = df.agg(F.max("delivery")).first()
    is_latest = col("delivery").eqNullSafe(latest_delivery)
    return df.filter(~is_latest), df.filter(is_latest)
