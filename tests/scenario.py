"""A small load with results worked out by hand in test_scenario.py.

All rows are made up for the tests: an annual price that twelve does not divide, a
subscription exported twice, one with its dates reversed, one that never got paid,
and one whose customer has no name.
"""

import datetime as dt
from decimal import Decimal

from ledgerline.schemas import RAW_CUSTOMERS, RAW_SUBSCRIPTIONS, RAW_TRANSACTIONS
from ledgerline.sources.exports import RawExports

AS_OF = dt.date(2023, 8, 31)


def day(month, of_month):
    return dt.date(2023, month, of_month)


CUSTOMERS = [
    (501, "Harbour Books", "NZ", day(1, 5)),
    (502, "  Fjord Optics\t", "NO", day(1, 9)),
    (503, "Mesa Tools", "MX", day(2, 1)),
    (504, None, "CL", day(2, 2)),
    (505, "Quiet Studio", "IE", day(3, 3)),
    (None, "Lost Kiosk", "PT", day(3, 4)),
]

SUBSCRIPTIONS = [
    (71, 501, "Annual", day(2, 10), day(5, 9), Decimal("1000")),
    (72, 502, "Monthly", day(6, 15), None, Decimal("45.5")),
    (72, 502, "Monthly", day(6, 15), None, Decimal("45.5")),
    (73, 503, "Monthly", day(7, 5), day(6, 20), Decimal("30")),
    (74, 505, "Monthly", day(5, 1), None, Decimal("60")),
    (75, 501, "Quarterly", day(5, 1), None, Decimal("90")),
    (76, None, "Monthly", day(5, 1), None, Decimal("15")),
    (77, 504, "Monthly", day(4, 1), day(4, 30), Decimal("20")),
]

TRANSACTIONS = [
    (9001, 71, day(2, 10), "Success"),
    (9002, 71, day(2, 10), "Success"),
    (9003, 71, day(3, 10), "Failed"),
    (9004, 71, day(3, 12), "Success"),
    (9005, 72, day(6, 15), "Success"),
    (9006, 72, day(7, 15), "Refunded"),
    (9007, 72, day(8, 15), "Pending"),
    (9008, 71, day(2, 1), "Success"),
    (9009, 73, day(7, 6), "Success"),
    (9010, 74, day(5, 2), "Failed"),
    (9011, 77, day(4, 1), "Success"),
]


def raw_exports(spark) -> RawExports:
    return RawExports(
        customers=spark.createDataFrame(CUSTOMERS, RAW_CUSTOMERS),
        subscriptions=spark.createDataFrame(SUBSCRIPTIONS, RAW_SUBSCRIPTIONS),
        transactions=spark.createDataFrame(TRANSACTIONS, RAW_TRANSACTIONS),
    )
