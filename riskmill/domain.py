"""Payment domain constants and fraud screening configuration."""

from dataclasses import dataclass

# The payment types that the service issues.
TRANSACTION_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "CASH_IN", "DEBIT")
# The types in which fraud occurs. Only these are scored.
FRAUD_TYPES = ("TRANSFER", "CASH_OUT")
# The valid labels: legitimate and fraud.
LABELS = (0, 1)
# The amount above which a payment must be reported, and the range of amounts at or just under it.
REPORTING_LIMIT = 10_000
STRUCTURING_BAND = (9_000, REPORTING_LIMIT)
# The fraud screening rules. Each one is a 0/1 column named flag_<rule>.
RULES = ("zero_dest_balance", "origin_emptied", "large_amount")
MAX_SCORE = len(RULES)


@dataclass(frozen=True)
class Screen:
    """Configurable thresholds for fraud screening.

    ``large_amount`` is the minimum amount that counts as large, and ``threshold`` is the number of
    rules a payment must trigger to be flagged as suspicious. The defaults favour recall, for
    first-line screening; a threshold of 3 is precise enough for automatic action.
    """

    large_amount: float = 200_000
    threshold: int = 2


DEFAULT_SCREEN = Screen()
