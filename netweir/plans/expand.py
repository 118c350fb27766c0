"""Row expansion for large fan-outs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from netweir.functions.columns import column
from netweir.session import parallelism

_SLICE_SIZE = 1 << 14
_SECTION_SIZE = _SLICE_SIZE << 14


def repeat_rows(df: DataFrame, num_repeats: Column | str, index_col: str) -> DataFrame:
    """Repeat each row `num_repeats` times, numbering the copies from 0 in a new column `index_col`.

    The index range is split into slices, which are repartitioned to the shuffle parallelism before
    the final explode. A row repeated billions of times therefore neither builds a huge array nor
    runs in a single task.
    """

    def explode_indices(step: int, span: int | None) -> Column:
        last_index = (
            col("_last")
            if span is None
            else least(col(index_col) + (span - 1), "_last")
        )
        return explode(sequence(col(index_col), last_index, lit(step).cast("long")))

    return (
        df.withColumns(
            {
                "_last": column(num_repeats).cast("long") - 1,
                index_col: lit(0).cast("long"),
            }
        )
        .filter("_last >= 0")
        .withColumn(index_col, explode_indices(_SECTION_SIZE, None))
        .withColumn(index_col, explode_indices(_SLICE_SIZE, _SECTION_SIZE))
        .repartition(parallelism(df.sparkSession))
        .withColumn(index_col, explode_indices(1, _SLICE_SIZE))
        .drop("_last")
    )
