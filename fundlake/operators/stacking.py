"""Union multiple DataFrames with a source label."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack(dfs_by_name: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by column name, prepending a column that identifies each row's source."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
