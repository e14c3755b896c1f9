"""A filter of fixed size that thins rows before a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

#: 64-bit words of a filter: half a megabyte, whatever the number of values.
FILTER_WORDS = 1 << 16


def membership_filter(values: DataFrame) -> Column:
    """One array value that marks each hash in the single column of values.

    Most other hashes are unmarked while there are fewer than some million values;
    beyond that more and more rows pass, and the join that follows does the work.
    """
    value = F.col(values.columns[0])
    slot = F.pmod(F.shiftright(value, 6), F.lit(FILTER_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))
    used = values.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    slots = values.sparkSession.range(FILTER_WORDS).select(F.col("id").cast("int").alias("slot"))
    every = slots.join(used, "slot", "left").select(F.struct("slot", F.coalesce("bits", F.lit(0)).alias("bits")).alias("s"))
    return stored(every.agg(F.sort_array(F.collect_list("s")).getField("bits").alias("bits")), "filter").scalar()


def marked(marks: Column, value: Column) -> Column:
    """Whether the filter in the column `marks` marks a hash."""
    slot = F.pmod(F.shiftright(value, 6), F.lit(FILTER_WORDS)).cast("int")
    return F.getbit(marks[slot], value.bitwiseAND(F.lit(63)).cast("int")) == 1
