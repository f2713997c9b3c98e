"""Pre-filter rows with a size-bounded Bloom filter so that most avoid a shuffle. Uses only built-in Spark functions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each bitmap is 4 KB, so the broadcast is capped at 256 MB, which is only reached above a hundred million keys.
MAX_BITMAPS = 2**16

_BITMAP_BITS = 2**15
_BITS_PER_KEY = 16
_NUM_PROBES = 3


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, max_bitmaps: int = MAX_BITMAPS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may occur in ``keys_df`` and rows whose key does not.

    The false positive rate is about 0.5%, so an exact join on the candidates must follow. The rate rises once the
    filter reaches its maximum size, and if the filter would be nearly saturated all rows are returned as candidates.
    ``key`` is a SQL expression valid on both inputs. ``keys_df`` is scanned twice, and ``df`` once per output used.
    """
    key_count = keys_df.count()
    if not key_count:
        return df.limit(0), df
    if key_count * _NUM_PROBES > max_bitmaps * _BITMAP_BITS:
        return df, df.limit(0)
    bitmap_index = f"pmod(xxhash64({key}), {min(math.ceil(key_count * _BITS_PER_KEY / _BITMAP_BITS), max_bitmaps)})"
    bit_positions = [
        f"pmod(xxhash64({key}, {probe}), {_BITMAP_BITS})"
        for probe in range(_NUM_PROBES)
    ]
    # Repartition before aggregating; otherwise every task would shuffle a partial copy of every bitmap.
    bitmaps = (
        keys_df.selectExpr(
            f"{bitmap_index} AS bitmap_no", f"array({', '.join(bit_positions)}) AS bits"
        )
        .repartition("bitmap_no")
        .selectExpr("bitmap_no", "explode(bits) AS bit")
        .groupBy("bitmap_no")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    might_contain = F.expr(
        " AND ".join([f"{bitmap_index} = bitmap_no", *map(_is_bit_set, bit_positions)])
    )
    candidates, unmatched = (
        df.join(F.broadcast(bitmaps), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def _is_bit_set(bit: str) -> str:
    byte = f"CAST(conv(hex(substring(bitmap, {bit} DIV 8 + 1, 1)), 16, 10) AS INT)"
    return f"getbit({byte}, {bit} % 8) = 1"
