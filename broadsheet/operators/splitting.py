"""Train/test splits and cross-validation folds.

Rows are assigned by a seeded hash of their key. Unlike ``randomSplit``, this needs no sort and
is stable across repartitioning, added rows and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from broadsheet.functions.sql import quoted

SEED = 42
TRAIN_FRACTION = 0.8
FOLDS = 4

_BUCKETS = 2**32


def _hash_bucket_sql(
    salt: str, seed: int, key_columns: Sequence[str], n_buckets: int
) -> str:
    return f"pmod(xxhash64('{salt}', {seed}L, {', '.join(map(quoted, key_columns))}), {n_buckets})"


def random_split(
    df: DataFrame,
    key_columns: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: each key is ``train`` with probability ``train_fraction``, else ``test``."""
    is_train = f"{_hash_bucket_sql('split', seed, key_columns, _BUCKETS)} < {int(train_fraction * _BUCKETS)}"
    return df.selectExpr("*", f"IF({is_train}, 'train', 'test') AS split")


def random_folds(
    df: DataFrame, key_columns: Sequence[str], n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a uniform, zero-based ``fold``, independent of the split made with the same seed."""
    return df.selectExpr(
        "*", f"int({_hash_bucket_sql('fold', seed, key_columns, n_folds)}) AS fold"
    )


def keyed_split(
    df: DataFrame,
    key_column: str,
    train_percent: int = 80,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``, reproducible in any system with MD5.

    A key's hash is the first 8 hex digits of the MD5 of a prefix followed by the key as a string.
    The prefix is ``<seed>:`` for the split and ``fold:<seed>:`` for the fold.
    """

    def build_hash_sql(prefix: str) -> str:
        return f"bigint(conv(substr(md5(concat('{prefix}', string({quoted(key_column)}))), 1, 8), 16, 10))"

    is_train = f"{build_hash_sql(f'{seed}:')} % 100 < {train_percent}"
    fold_sql = f"int({build_hash_sql(f'fold:{seed}:')} % {n_folds})"
    return df.selectExpr("*", f"IF({is_train}, 'train', 'test') AS split").selectExpr(
        "*", f"IF(split = 'train', {fold_sql}, NULL) AS fold"
    )
