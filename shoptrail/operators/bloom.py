"""A fixed-size Bloom filter for prefiltering a wide table before a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, which bounds its broadcast size. The false positive rate
# is about 4% at four million keys; with far more, every row passes but results stay correct.
_BLOOM_FILTER_WORDS = 2**19


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus some false positives. Key types must match on both sides."""
    return _probe(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Run an exact anti join that scans `df` twice but shuffles only the rows that match the Bloom filter."""
    false_positives = bloom_prefilter(df, excluded_keys, key).join(
        excluded_keys, key, "left_anti"
    )
    return _probe(df, excluded_keys, key, "left_anti").unionByName(false_positives)


def _probe(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    bloom_filter = keys_df.groupBy(_word_index(key).alias("_bloom_word")).agg(
        F.bit_or(_bit_mask(key)).alias("_bloom_bits")
    )
    might_contain = (_word_index(key) == F.col("_bloom_word")) & (
        F.col("_bloom_bits").bitwiseAND(_bit_mask(key)) == _bit_mask(key)
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _word_index(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 18) % _BLOOM_FILTER_WORDS


def _bit_mask(key: str) -> Column:
    """Return the mask of the three bits that a key sets in its word."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
