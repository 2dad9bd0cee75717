"""Share-of-total expressions for pre-aggregated rows."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide


def share_of_total(measure: str, *partition_cols: str) -> Column:
    """Divide each row's ``measure`` by its sum over a window partitioned by ``partition_cols``."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy(*partition_cols)))
