"""Predicates for train/test splits."""

import math

from gradewright.functions.sql import quote

# Default test set fraction, and the seed for the first holdout run.
TEST_FRACTION = 0.2
SEED = 42


def held_out(
    seed: int = SEED, key: str | None = None, test_fraction: float = TEST_FRACTION
) -> str:
    """Build a predicate that assigns about ``test_fraction`` of the rows to the test set.

    With a ``key``, the split uses its MD5 hash, so rows with the same key stay together and the split is reproducible
    across clusters. Without one, rows are sampled independently. Only do that on rows read directly from files, where
    the row order is deterministic and a retried task produces the same sample.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    if key is None:
        return f"(rand({seed}) < {test_fraction})"
    hash_threshold = min(math.ceil((1 - test_fraction) * 2**32), 2**32 - 1)
    return f"(md5(concat_ws(':', '{seed}', string({quote(key)}))) >= '{hash_threshold:08x}')"
