"""Downsampling of legitimate transactions that retains all of the rare fraud cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions import row_hash

# Default sampling fraction for legitimate transactions.
LEGITIMATE_FRACTION = 0.04


def sample_keep_positives(
    raw: DataFrame, fraction: float = LEGITIMATE_FRACTION, seed: int = 0
) -> DataFrame:
    """Keep all fraud rows and sample the rest with probability ``fraction``.

    Sampling uses a hash of the seed and the whole row, so it is deterministic regardless of
    partitioning, row order or retries. Duplicate rows are kept or dropped together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not at {fraction}")
    sample_hash = F.shiftrightunsigned(row_hash(raw.columns, seed), 11)
    return raw.filter((F.col("isFraud") == 1) | (sample_hash < round(fraction * 2**53)))
