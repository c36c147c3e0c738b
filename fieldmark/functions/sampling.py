"""Deterministic train/test splits and fold assignment.

Rows are assigned by a hash of their event id. Assignments are stable across retries, repartitioning
and new data, and duplicates of an event can never leak between the training and test sets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

SEED = 42
TRAIN_PERCENT = 80
FOLDS = 4


def event_hash(event_id: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return an unsigned 32-bit hash: the first 8 hex digits of the MD5 of ``seed:salt:id``."""
    digest = md5(concat(lit(f"{seed}:{salt}:"), event_id))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def split_bucket(event_id: Column | str, seed: int = SEED) -> Column:
    """Assign a bucket from 0 to 99. Buckets below ``TRAIN_PERCENT`` form the training set."""
    return (event_hash(event_id, "split", seed) % 100).cast("int")


def fold_id(event_id: Column | str, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``FOLDS - 1``, independent of the split bucket."""
    return (event_hash(event_id, "fold", seed) % FOLDS).cast("int")
