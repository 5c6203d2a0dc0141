"""A small synthetic dataset of edge cases for the tests.

Values are drawn from short lists, so ties, duplicates and boundary cases are common. The data is skewed:
one sender has a third of the payments, and one payment is duplicated many times.
"""

import random

from riskmill.operators.parsing import HEADER
from tests.support import BOUNDARY_PAYMENTS, SUSPICIOUS_OVERRIDES, make_payment, review

_STEPS = [None, -30, -1, 0, 1, 2, 6, 7, 23, 24, 25, 26, 48, 49, 170, 193, 743]
_TYPES = (
    ["TRANSFER"] * 9
    + ["CASH_OUT"] * 7
    + ["PAYMENT", "CASH_IN", "DEBIT", None, "", "transfer", "CASH_OUT "]
)
_AMOUNTS = [
    None,
    -5.0,
    0.0,
    0.1,
    0.2,
    0.125,
    8999.99,
    9000.0,
    9000.0,
    10000.0,
    10000.01,
    199999.99,
    2e5,
    2e5,
    3e9,
]
_BALANCES = [None, 0.0, 0.0, 0.0, 0.0, 0.3, -12.5, 9000.0, 19000.0, 200000.1]
# The last two sort differently by code point than by UTF-16 code unit.
_ACCOUNTS = [
    None,
    "",
    " C1",
    "c1",
    "M1",
    "X1",
    "C" + "9" * 2000,
    *[f"C{n}" for n in range(25)],
    "Ｃ1",
    "𝐂1",
]
# Deliberately corrupted numbers.
_NUMERIC_STRINGS = [
    "",
    "  ",
    " 7 ",
    "+7",
    "-0",
    "007",
    "7.5",
    "7.",
    ".5",
    ".",
    "1e2",
    "1e",
    "1e999",
    "2.5E6",
    "0x1F",
    "1d",
]
_NUMERIC_STRINGS += [
    "NaN",
    "Infinity",
    "７",
    "7\t",
    "7\u0085",
    "1_0",
    "-",
    "n/a",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
_PAGE_PATHS = [None, "", "/", "/", "/", "/a", "/A", " /a", "/é?x=1"]


def generate_tables(seed=0):
    """Generate records for all five tables, keyed by table name."""
    choose = random.Random(seed).choice

    def generate_payment():
        return make_payment(
            step=choose(_STEPS),
            type=choose(_TYPES),
            amount=choose(_AMOUNTS),
            nameOrig=choose(["C0", choose(_ACCOUNTS), choose(_ACCOUNTS)]),
            nameDest=choose(["C0", choose(_ACCOUNTS), choose(_ACCOUNTS)]),
            isFraud=choose([0] * 12 + [1, 1, 2, None]),
            isFlaggedFraud=choose([0, 0, 0, 1, None]),
            **{name: choose(_BALANCES) for name in make_payment() if "balance" in name},
        )

    def generate_line():
        fields = [
            "" if value is None else str(value) for value in generate_payment().values()
        ]
        for index in (0, 2, 9, choose(range(11))):
            fields[index] = choose([fields[index], choose(_NUMERIC_STRINGS)])
        line = ",".join(fields)
        malformed_lines = [
            "",
            "   ",
            "\t",
            HEADER,
            f" {HEADER}",
            f"{line},",
            line[:9],
            "," * 10,
            f'"{line}"',
        ]
        return choose([line] * 12 + malformed_lines)

    def generate_hit(number):
        page = choose(
            [None, *[{"pagePath": path, "pageTitle": "Title"} for path in _PAGE_PATHS]]
        )
        hit = {
            "hitNumber": number,
            "type": choose(["PAGE", "PAGE", "PAGE", "EVENT", "page", None]),
            "page": page,
        }
        return choose([hit] * 9 + [None])

    def generate_session():
        return {
            "session_id": choose(range(30)),
            "shard_day": choose(
                ["20170731", "20170801", "20170801", "20170803", "20170807", "20170808"]
            ),
            "visitor_id": choose([None, *range(8)]),
            "hits": choose(
                [
                    None,
                    [],
                    *[
                        [generate_hit(number) for number in range(length)]
                        for length in (1, 3, 8)
                    ],
                ]
            ),
        }

    arrival_hours = [24, 25, 30, 49, 50, 767]
    messages = [
        generate_payment() | {"message_id": n, "arrival_hour": choose(arrival_hours)}
        for n in range(400)
    ]
    review_hours = [None, 23, 24, 25, 72, 73, 98, 99]
    files = ["drop_1.csv", "drop_2.csv", "drop_3.csv"]
    return {
        "raw_transactions": [generate_payment() for _ in range(700)]
        + BOUNDARY_PAYMENTS
        + [make_payment(**SUSPICIOUS_OVERRIDES)] * 60,
        "transaction_feed": messages + [choose(messages) for _ in range(120)],
        "label_reviews": [
            review(
                n * 37 % 601,
                choose([3, *range(420)]),
                choose(review_hours),
                choose([0, 1, None]),
            )
            for n in range(600)
        ],
        "landing_lines": [
            {
                "line_id": n,
                "file_name": choose(files),
                "line_no": n + 1,
                "line_text": generate_line(),
            }
            for n in range(400)
        ],
        "web_sessions": [generate_session() for _ in range(120)],
    }
