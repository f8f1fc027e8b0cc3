"""Edge-case rows for every raw table. All data is synthetic, including the corrupt records."""

from datetime import date, datetime

from tallyhouse.sources import feeds

BIG_ID = 2**40
INT_MAX = 2**31 - 1
JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)
FIRST = date(2025, 3, 10)
SECOND = date(2025, 3, 20)

_CUSTOMERS = [
    (1, "K1", "Jon", "Old", "S", "M", JAN),
    (1, "K1", " Jon ", "New", " m", "f ", FEB),
    (1, "K1", " Jon ", "New", " m", "f ", FEB),
    (2, "K2", "Dated", "Loses", "M", "MALE", MAR),
    (2, "K2", "Undated", None, None, None, None),
    (3, "K3", "\U00020bb7", "Sorts later", "x", "", JAN),
    (3, "K3", "\uff21", "Sorts first", "", " ", JAN),
    (3, None, "", "", "Single", "Female", JAN),
    (4, " K1 ", 'Say "hi", ok', "two\nlines", "S", "Unknown", date(1500, 3, 1)),
    (5, "", "\tTab\u00a0", "back\\slash\r\nand, more\r", "NULL", "F", JAN),
    (BIG_ID, "K-9", "Jon", "x" * 50, "s", "m", JAN),
    (None, "K1", "No", "Id", "M", "F", JAN),
    (None, None, None, None, None, None, None),
]
_PRODUCTS = [
    (1, "AA-BB-CC-01-X", "Tent", 10, "M ", JAN, date(2020, 1, 1)),
    (2, "AA-BB-CC-01-X", "Tent", None, "r", FEB, None),
    (2, "AA-BB-CC-01-X", "Tent", None, "r", FEB, None),
    (3, "AA-BB-CC-01-X", " Tent ", -5, "", FEB, MAR),
    (4, "AA-BB-CC-01-X", "Tent", 7, "T", None, None),
    (5, "AA-ZZ-CC-01-X", "Same number", 99, "S", FEB, None),
    (6, "AA-BB-DD-02", "Four pieces", INT_MAX, "x", JAN, None),
    (7, " AA-BB-EE-03-Y-Z", "Padded", 0, None, JAN, None),
    (8, "AA", "Short", 1, "M", JAN, None),
    (9, "", "", 1, "M", JAN, None),
    (BIG_ID, None, "No key", 1, "M", JAN, None),
    (None, None, None, None, None, FEB, None),
]
_SALES_DATES = (20230101, 20230108, 20230113)
_SALES = [
    ("O1", "CC-01-X", 1, *_SALES_DATES, 20, 2, 10),
    ("O1", "CC-01-X", 1, *_SALES_DATES, 20, 2, 10),
    (" O1", " CC-01-X ", 2, *_SALES_DATES, None, -2, -10),
    ("O2", "CC-01-X", 3, 20230201, 20230204, 20230203, -25, 2, 10),
    ("O2", "DD-02", BIG_ID, 20240229, 20240229, 20240229, 1, 2, INT_MAX),
    ("O3", "AA-BB-CC-01-X", 4, 0, 20230108, 202301130, 0, 3, 5),
    ("O4", "DD-02-", 5, 20230101, None, -20230113, None, None, None),
    ("O5", "CC-01-X", 404, 20221231, 20230108, None, -25, 2, None),
    ("O5", "CC-01-X", 1, 20230301, None, None, 30, None, 0),
    ("", "", 1, 5489, 20230108, 20230113, 20, 2, 10),
    ("O6", "--", 1, 20230109, 20230108, 20230113, 20, 2, 10),
    ("O6", "CC-01-X", 1, 20230101, 20230108, 0, 20, 0, None),
    ("O6", "CC-01-X", 1, *_SALES_DATES, 20, 0, 10),
    ("O6", "CC-01-X", 1, *_SALES_DATES, 20, 2, None),
    (None, None, None, None, None, None, None, None, None),
]
_RECORDS = {
    feeds.CUSTOMERS: [
        "a header, that is never checked",
        '1,K1," Jon, ""J"" ","",NULL,, 2024-02-29 ',
        " +7 ,K\\1,\tTab,Ünï,S,M,0001-01-01",
        ",,,,,,",
        "",
        '1,K1,"open,Lee,S,M,2024-01-01',
        '1,K1,mid"quote,Lee,S,M,2024-01-01',
        '1,K1,"closed" late,Lee,S,M,2024-01-01',
        '"",K1,Jon,Lee,S,M,2024-01-01',
        "9223372036854775808,K1,Jon,Lee,S,M,never",
        "\t1,K1,Jon,Lee,S,M,2024-01-01",
        "1,K1," + "\U00020bb7" * 50 + ",Lee,S,M,2024-01-01",
        '1,K1,"' + 'ab""' * 5000 + '",Lee,S,M,2024-01-01',
        "1,K1,Jon,Lee,S,M,2023-02-29",
        "1,K1,Jon,Lee,S,M,0000-01-01",
        "1,K1,Jon,Lee,S,M,2024-1-1",
    ],
    feeds.PRODUCTS: [
        "header",
        ' 2.5 , AA-BB , "quoted" ,1,M,,',
        '-2.5," AA-BB ","", 1.005 ,M ,"", ',
        '1,K,N,"",M,2024-01-31,2024-02-30',
        '"",K,N,1,M,2024-01-31,',
        ",K,N,9999999999.995,M,,",
        ",K,N,1e3,M,,",
    ],
    feeds.SALES: [
        "header",
        '" O1 ",P, 7 ,20250401,0,,10,2,5',
        "O1,P,7.5,20250401.0,20250401.5,-20250401,-1.005,-2.5,0.004",
        "O1,P,7,20250431,20250401,20250401,10,2,5",
        "O1,P,7," + "9" * 45 + ",,,10,2,5",
        "O1,P,7,20250401,,,10,2147483647.5,5",
        'O1,P,7,20250401,,,"",2,5',
        "O1,P,7,20250401,,,ten,2,5.",
        "O1,P,7,20250401,,,10,2,5,extra",
    ],
    feeds.DEMOGRAPHICS: [
        "HEADER",
        "K1,0000-00-00,M",
        'K1,"",',
        "K1, 0000-00-00,F",
        "K1,  ,F",
        "K1,x",
    ],
    "CRM_CUST_INFO": ["header", "1,K1,Jon,Lee,S,M,2024-01-01"],
}

EDGE_CASE_ROWS = {
    feeds.CUSTOMERS: _CUSTOMERS,
    feeds.PRODUCTS: _PRODUCTS,
    feeds.SALES: _SALES,
    feeds.DEMOGRAPHICS: [
        ("NASK1", date(2025, 3, 2), " male"),
        ("K1", date(2025, 3, 3), "F"),
        ("K2", None, "man"),
        ("K2", None, "man"),
        ("NASNASK3", date(1900, 1, 1), "woman"),
        ("NASK-9", JAN, " "),
        ("", JAN, "Unknown"),
        (None, None, None),
    ],
    feeds.LOCATIONS: [
        ("K-1", " usa"),
        ("K1", "de"),
        ("K2", " DE "),
        (" K-3 ", "US\t"),
        ("K3", "  "),
        ("K-9", None),
        (None, "France "),
    ],
    feeds.CATEGORIES: [
        ("AA_BB", "Shelter", "Tents", "Yes"),
        ("AA_BB", " Shelter", None, ""),
        (" AA_ZZ", None, "Tarps", None),
        ("_", "Keyless", " ", "No"),
        (None, None, None, None),
    ],
    feeds.CUSTOMER_DELIVERIES: [
        (1, "K1", "Stale", "Record", "S", "M", JAN, FIRST),
        (1, "K1", " Jon ", "New", " M", "M", FEB, SECOND),
        (9, "K9", "New", "First", "S", "F", JAN, FIRST),
        (9, "K9", "New", "Again", "S", "F", None, SECOND),
        (8, "K8", "New", "Second", "S", "F", JAN, SECOND),
        (None, "K7", "No", "Id", "S", "F", JAN, SECOND),
    ],
    feeds.PRODUCT_DELIVERIES: [
        (10, "AA-BB-CC-01-X", "Back-dated", 1, "M", date(2023, 1, 15), None, FIRST),
        (*_PRODUCTS[6], FIRST),
        (11, None, "No key", 1, "M", MAR, None, SECOND),
        (12, "AA-BB_CC-01-X", "Other key, same split", 1, "M", MAR, None, SECOND),
    ],
    feeds.SALES_DELIVERIES: [
        *((*row, FIRST) for row in _SALES),
        ("O9", "CC-01-X", 1, 20190101, 20190102, 20190103, 20, 2, 10, SECOND),
    ],
    feeds.LANDED_RECORDS: [
        (
            -1000 * feed_index - line_no,
            feed,
            f"{feed}.csv",
            datetime(2025, 4, 1, 2, 30),
            line_no,
            text,
        )
        for feed_index, (feed, lines) in enumerate(_RECORDS.items())
        for line_no, text in enumerate(lines, start=1)
    ],
}
