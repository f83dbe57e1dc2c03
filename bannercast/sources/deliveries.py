"""Split a stored log into consecutive batches to simulate incremental arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches by their Parquet row index, without modifying them.

    Logs are stored in arrival order, so late-arriving rows remain late in the batches.
    """
    row_index = F.col("_metadata.row_index")
    (max_row_index,) = df.select(F.max(row_index)).first()
    batch_index = F.floor(row_index * num_batches / ((max_row_index or 0) + 1))
    return [df.filter(batch_index == i) for i in range(num_batches)]
