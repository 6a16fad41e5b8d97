"""Split rows by approximate membership in a large set of hashes, without shuffling the rows.

The set is stored as a Bloom filter: a staged table of bit pages that is small enough to broadcast. There are no false
negatives. The false positive rate is about 0.5%, and rises once the filter reaches its maximum size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gradewright.frames import aggregate
from gradewright.functions.sql import array_of, quote_all
from gradewright.session import broadcast_bytes
from gradewright.sources.scratch import scratch_scope, stage

HASH_COLUMN = "_row_hash"

_WORDS_PER_PAGE = 16
_MEMBERS_PER_PAGE = 4 * _WORDS_PER_PAGE

# Size of one page in a broadcast table, including its key and index entry.
_PAGE_BYTES = 256

# The top 28 bits of the 48-bit hash select a word in the page and four bits in that word.
_WORD_INDEX = f"int({HASH_COLUMN} >> 44)"
_BIT_MASK = (
    "("
    + " | ".join(
        f"(1L << int(({HASH_COLUMN} >> {shift}) & 63))" for shift in (20, 26, 32, 38)
    )
    + ")"
)


def with_row_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append ``_row_hash``, a 48-bit hash of ``columns``. Equal values produce equal hashes."""
    return df.selectExpr(
        "*", f"xxhash64({quote_all(columns) or 0}) >>> 16 AS {HASH_COLUMN}"
    )


def split_by_bloom_filter(
    df: DataFrame, members_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``_row_hash`` may be in ``members_df`` and rows whose hash definitely is not."""
    with scratch_scope() as stage_result:
        hashes_df = stage(members_df.select(HASH_COLUMN))
        max_pages = broadcast_bytes(df.sparkSession) // _PAGE_BYTES
        page_expr = f"{HASH_COLUMN} % {max(min(math.ceil(hashes_df.count() / _MEMBERS_PER_PAGE), max_pages), 1)}"
        masks_df = hashes_df.selectExpr(
            f"{page_expr} AS _page", f"{_WORD_INDEX} AS word", f"{_BIT_MASK} AS mask"
        )
        words_expr = array_of(
            f"bit_or(IF(word = {word}, mask, 0L))" for word in range(_WORDS_PER_PAGE)
        )
        bloom_filter_df = broadcast(
            stage_result(aggregate(masks_df, ["_page"], _words=words_expr))
        )
    might_contain = expr(
        f"{page_expr} = _page AND (_words[{_WORD_INDEX}] & {_BIT_MASK}) = {_BIT_MASK}"
    )
    return df.join(bloom_filter_df, might_contain, "semi"), df.join(
        bloom_filter_df, might_contain, "anti"
    )
