"""A dataset sampled from small pools of edge-case values to exercise their combinations.

All names, addresses and malformed lines here are synthetic test data.
"""

import random
from datetime import date, datetime

IDS = [None, -1, *range(1, 16), 2**40]
CUSTOMER_NUMBERS = [None, "", " KU1", "ku2 ", "kü3", *(f"KU{n}" for n in range(1, 10))]
NAMES = [
    None,
    "",
    "  ",
    " Ann ",
    "Ann",
    "Anne",
    "Zoë",
    "\tBo",
    "Иван",
    "🚲",
    "\uffee",
    "x" * 300,
]
CODES = [None, "", " m", "M", "F ", "s", "R", "t", "Male", "female ", "M\r", "?"]
DATES = [None, date(1899, 12, 31), *(date(2025, 1, day) for day in (1, 2, 3))]
BIRTHDAYS = [
    None,
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(2000, 2, 29),
    date(2026, 1, 1),
    date(2026, 1, 2),
]
COUNTRIES = [None, "", " ", "de", " USA ", "US", "germany", "DE\r", "Côte d'Ivoire"]
PRODUCT_KEYS = [
    *(None, "AB", "AB-CD-", "AB-CD-P1", "ab-cd-p1 ", "EF-GH-P1"),
    *("AB-CD-P2", "EF-GH-P3", "XX-YY-P4", "EF-GH-P5", " AB-CD-P6"),
]
TIMESTAMPS = [
    None,
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 12),
    datetime(2024, 3, 1),
    datetime(2025, 2, 1, 23, 59, 59),
]
ORDER_NUMBERS = [None, "", "so1 ", " SO1", *(f"SO{n}" for n in range(1, 30))]
SALES_PRODUCT_KEYS = [None, "", "p1 ", " P1", "P1", "P2", "P3", "P4", "P5", "P9"]
INT_DATES = [
    *(
        None,
        0,
        -1234567,
        5489,
        20230230,
        20241301,
        120240101,
        18991231,
        20500101,
        20500102,
    ),
    *(20240101, 20240229, 20240301, 20241231, 20250131, 20250201, 20250301, 20250801)
    * 2,
    20260101,
]
EMAILS = [
    None,
    "",
    "none",
    " A@X.example",
    *(f"{letter}@x.example" for letter in "abcdefghijklmn"),
]

FEED_FILES = {
    ("crm/cust_info.csv", "crm_cust_info"): [
        "\ufeffcst_id,cst_key,cst_firstname,cst_lastname,status,gender,created\r",
        '1,KU1, Ann ,"Lee",S,F,2024-02-29\r',
        "-007,KU2,,,,,0001-01-01",
        "",
        "\r",
        "   ",
        ",,,,,,",
        "cst_id,cst_key,cst_firstname,cst_lastname,status,gender,created",
        '2,KU2,"Lee, Ann",Lee,S,F,2024-01-01',
        "+3,KU3,A,B,S,F,2024-01-01",
        " 3,KU3,A,B,S,F,2024-01-01",
        "٣,KU3,A,B,S,F,2024-01-01",
        "9223372036854775807,KU3,A,B,S,F,2024-01-01",
        "9223372036854775808,KU3,A,B,S,F,2023-02-29",
        "4,KU4,A,B,S,F,2023-02-29",
        "4,KU4,A,B,S,F,0000-01-01",
        "4,KU4,A,B,S,F,2024-1-1",
        "4,KU4,A,B,S,F,2024-01-01 00:00:00",
        "4,KU4,A,B,S,F,2024-01-01\r\r",
        f"5,KU5,{'🚲' * 50},B\rC,S,F,2024-01-01",
        f"5,KU5,{'é' * 51},B,S,F,2024-01-01",
    ],
    ("crm/prd_info.csv", "crm_prd_info"): [
        "",
        "1,AB-CD-P1,Tent,5,M,2024-01-01 23:59:59,",
        "2,AB-CD-P2,Tarp,-2147483648,R,2024-01-01,2024-02-01",
        "3,AB-CD-P3,Mat,2147483648,R,2024-01-01,",
        "4,AB-CD-P4,Mat,1,R,2024-01-01 24:00:00,",
        "5,AB-CD-P5,Mat,1,R,2024-01-01T00:00:00,",
    ],
    ("crm/sales 1%.csv", "crm_sales_details"): [
        "header",
        *["SO1,P1,1,20240101,20240102,20240110,10,2,5"] * 2,
        "SO2,p2 ,-7,0,,20240230,,3,4\r",
        "SO3,P1,1,20240101,20240102,20240110,1.5,2,5",
        "SO3,P1,1,20240101,20240102,20240110,-,2,5",
    ],
    ("../loc_a101.csv", "erp_loc_a101"): [
        "cid,cntry",
        "cid,cntry",
        "KU-1,DE\r\r",
        "KU-2",
    ],
    ("erp/px_cat_g1v2.csv", "erp_px_cat_g1v2"): ["id,cat,subcat,maintenance"],
    ("données/" * 60, "erp_loc_a101"): ["cid,cntry", "KU-3,Chile"],
    ("other.csv", "CRM_CUST_INFO"): ["header", "not one of the six feeds"],
}

DAILY_FILES = [
    [
        "\ufeffSLS_PRICE, sls_ord_num ,note,sls_price\r",
        "7,A,x,8\r",
        " +7 ,B,,",
        "",
        "1.5,C,,",
        "7,D",
    ],
    [
        "sls_ord_num;sls_cust_id;sls_sales",
        "a,b;3000000000;",
        "E;1;3000000000",
        f"{'é' * 51};1;1",
    ],
    [
        "SO1,P1,1,20240105,20240106,20240110,10,2,5",
        "SO2,P1,1,20240105,20240106,20240110,10,2,5",
    ],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every table in a dataset, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(count: int, *pools: list) -> list[tuple]:
        return [tuple(map(rng.choice, pools)) for _ in range(count)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def generate_batches(keys: list, new_key: object, get_pools) -> list[tuple]:
        """Generate three batches. The first duplicates the new key, the second all sampled keys."""
        rows = []
        for batch_no in (1, 2, 5):
            batch_keys = rng.sample(keys, 6) * (2 if batch_no == 2 else 1)
            batch_keys += [new_key] * (2 if batch_no == 1 else 1)
            rows += [
                sample_rows(1, [key], *get_pools(batch_no), [batch_no])[0]
                for key in batch_keys
            ]
        return rows

    def get_staged_customer_pools(batch_no: int) -> list[list]:
        create_dates = [
            None,
            *(date(2025, 1, day) for day in (3, 4, 3 + batch_no, 3 + batch_no)),
        ]
        return [CUSTOMER_NUMBERS, NAMES, NAMES, CODES, CODES, create_dates]

    amounts = [None, 0, -7, 10, 20, 50]
    quantities = [None, 0, -1, 1, 2, 2, 50_000]
    prices = [None, 0, -10, 5, 10, 10, 25, 2**31 - 1, -(2**31)]
    sales_pools = [
        ORDER_NUMBERS,
        SALES_PRODUCT_KEYS,
        [*IDS, 77, 78],
        *[INT_DATES] * 3,
        amounts,
        quantities,
        prices,
    ]
    erp_numbers = [
        *CUSTOMER_NUMBERS,
        "NASKU1",
        "nasku2",
        "NASNASKU4",
        " NASKU5",
        "NAS",
        "KÜ3",
    ]
    product_pools = [
        IDS,
        PRODUCT_KEYS,
        NAMES,
        [None, -5, 0, 3, 2**31 - 1],
        CODES,
        TIMESTAMPS,
        TIMESTAMPS,
    ]
    return {
        "crm_cust_info": add_duplicates(
            sample_rows(50, IDS, CUSTOMER_NUMBERS, NAMES, NAMES, CODES, CODES, DATES)
        ),
        "crm_prd_info": add_duplicates(sample_rows(45, *product_pools)),
        "crm_sales_details": add_duplicates(sample_rows(300, *sales_pools)),
        "erp_cust_az12": add_duplicates(sample_rows(20, erp_numbers, BIRTHDAYS, CODES)),
        "erp_loc_a101": add_duplicates(
            sample_rows(18, [*CUSTOMER_NUMBERS, "K-U-1", "KU-2", "KU–4"], COUNTRIES)
        ),
        "erp_px_cat_g1v2": sample_rows(
            7, [None, "AB_CD", "ab_cd ", "EF_GH", "ZZ"], NAMES, NAMES, CODES
        ),
        "crm_cust_contact": add_duplicates(
            sample_rows(16, CUSTOMER_NUMBERS, NAMES, EMAILS)
        ),
        "stg_crm_cust_info": generate_batches(
            [*IDS, 20, 21, 22], 77, get_staged_customer_pools
        ),
        "stg_crm_cust_contact": generate_batches(
            [number for number in CUSTOMER_NUMBERS if number != "KU2"],
            "KU77",
            lambda _: [NAMES, EMAILS, TIMESTAMPS],
        ),
        "stg_crm_sales_details": add_duplicates(
            sample_rows(24, *sales_pools, [1, 2, 5])
        ),
        "feed_lines": [
            (file_name, line_no, feed, text)
            for (file_name, feed), lines in FEED_FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ]
        + [("erp/lost_its_header.csv", 7, "erp_loc_a101", "KU-5,US")],
        "daily_feed_lines": [
            (f"{file_index}.csv", line_no, "crm_sales_details", text)
            for file_index, lines in enumerate(DAILY_FILES)
            for line_no, text in enumerate(lines, start=1)
        ],
    }
