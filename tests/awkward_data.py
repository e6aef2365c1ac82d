"""Small test tables covering edge cases. All rows, including the corrupt ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta

from tests.support import Line

DESCRIPTIONS = (
    "MUG",
    "MUG !",
    " mug",
    "\tCAFÉ - MUG_2 !",
    "CAFE\u0301 🌿",
    "\u3000茶碗\u00a0",
    "𝐀𝐁 BOWL",
    "gift set",
    "G.I.F.T BAG",
    "ROSETTE",
    "POSTAGE",
    "CHE-CKED SCARF",
    "found damaged",
    "POST CARD",
    'LAMP, 12" "TALL"',
    "TWO\nLINES",
    "BACK\\SLASH\\",
    "- DASH -",
    "???",
    " ",
    "NA",
    "NA ",
    "LONG " * 3000 + "sample",
)
STOCK_CODES = ("A-1", "A1", " A1 ", "a1", "B.2", "B-2", "--", "#", "C3", "null")
INVOICES = ("1001", "#1001", "1002", "C1003", "1004 ", "##", "1005", "1006", "N/A")
COUNTRIES = ("Estmark", "Estmark", "Estmark", "ESTMARK", "Ölandria ", "?", "None")
PRICES = (0.01, 0.02, 0.1 + 0.2, 1.0000005, 2.0, 2.0, 2.0, 2.5, 3.75, 9.99, 250.0)
BAD_DATES = (
    "2023-02-29 08:00:00",
    "2024-03-07 24:00:00",
    "2024-03-07 09:05:60",
    "2024-03-07T09:05:41",
    "2024-3-7 09:05:41",
    "2024-03-07 09:05:41\n",
    " 3/7/2024 9:05",
    "13/7/2024 9:05",
    "3/7/24 9:05",
    "0000-01-01 00:00:00",
    "٣/7/2024 9:05",
    "N/A",
)
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def make_random_lines(count, start, days, seed):
    """Generate lines with messy text and both date formats; about a third belong to customer 1."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        time = start + timedelta(minutes=rng.randrange(days * 24 * 60))
        month_first = (
            f"{time.month}/{time.day}/{time.year} {time.hour}:{time.minute:02}"
        )
        line = Line(
            rng.choice(INVOICES),
            rng.choice(STOCK_CODES),
            rng.choice(DESCRIPTIONS),
            rng.choice((1, 1, 2, 6, 48, 120)),
            rng.choice((str(time), month_first)),
            rng.choice(PRICES),
            rng.choice((1, rng.randrange(2, 30), 7_000_000_000 + rng.randrange(15))),
            rng.choice(COUNTRIES),
        )
        lines.append((time, line))
    return lines


def make_edge_case_lines():
    return [
        *[Line(**{name: None}) for name in Line._fields],
        *[
            Line(**{name: ""})
            for name in ("invoice_no", "description", "invoice_date", "country")
        ],
        *[Line(invoice_date=text) for text in BAD_DATES],
        *[
            Line(unit_price=price)
            for price in (0.0, -1.0, math.nan, math.inf, 1e12, 4e-7, 5e-7)
        ],
        *[Line(quantity=quantity) for quantity in (0, -3)],
        Line(quantity=-3, invoice_date="soon"),
        Line(quantity=2**31 - 1, unit_price=999_999_999_999.5, customer_id=-5),
        # The same timestamp in both formats, inside New York's DST gap.
        Line(invoice_date="2024-03-10 02:30:00", customer_id=40),
        Line(invoice_date="03/10/2024 02:30", customer_id=40),
        Line(invoice_date="2023-10-31 23:59:59", customer_id=41, country="Tiny"),
        # Prices at and just beyond both repair thresholds for a median of 2.
        *[Line(str(n), "P-9", unit_price=2.0) for n in range(9)],
        *[
            Line(stock_code="P-9", unit_price=price)
            for price in (200.0, 200.01, 0.02, 0.019999)
        ],
    ]


def make_ledger():
    lines = [
        line for _, line in make_random_lines(600, datetime(2024, 1, 1), 400, seed=1)
    ]
    return lines + lines[:40] + make_edge_case_lines() * 2 + [Line()] * 300


def make_feed():
    rng = random.Random(2)
    sales = make_random_lines(300, datetime(2025, 1, 20), 60, seed=3)
    delays = [timedelta(hours=hours) for hours in (-1, 1, 2, 72, 72.001, 2000)]
    deliveries = [
        (time + rng.choice(delays), line) for time, line in sales + sales[:80]
    ]
    deliveries += [
        (datetime(2024, 3, 9), line)
        for line in make_ledger()[:30] + make_edge_case_lines()
    ]
    deliveries += [
        (datetime(2025, 3, 1), Line(customer_id=99, invoice_date="2/28/2025 9:00"))
    ] * 50
    deliveries += [
        (datetime(2025, 3, 1), Line(stock_code="NEW", invoice_date="6/1/2023 9:00"))
    ]
    return [
        (n, rng.choice((1, 2, 4)), time, *line)
        for n, (time, line) in enumerate(deliveries)
    ]


def to_csv_line(line):
    fields = ["" if value is None else str(value).replace("\n", " ") for value in line]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if '"' in text else text for text in fields
    )


def make_uploaded_files():
    """Return the five mapped column names and the file's lines, keyed by upload ID."""
    defaults = (None,) * 5
    sales = [
        to_csv_line(line)
        for _, line in make_random_lines(400, datetime(2024, 5, 1), 90, seed=4)
    ]
    valid = "1,K,MUG,2,3/7/2024 9:05,1.5,204,X"
    edge_cases = [
        "",
        HEADER,
        "1,K,MUG,2",
        valid + ",,",
        '"' + valid,
        valid.replace("MUG", 'MU"G'),
        valid.replace("MUG", '"MUG" '),
        valid.replace("MUG", '""'),
        valid.replace("MUG", '""""'),
        valid.replace("MUG", '"NA"'),
        valid.replace("MUG", '"' + 'a,""' * 20_000 + '"'),
        *[
            valid.replace(",2,", f",{text},")
            for text in ("2.0", " 2", "1234567890", "-0", "NA")
        ],
        *[
            valid.replace("1.5", text)
            for text in ('"1,5"', "$1", "1.", ".5", "1e3", "9" * 18)
        ],
        *[
            valid.replace("204", text)
            for text in ("204.9", "204.0", "-0.5", "9" * 19, "٢")
        ],
        valid.replace("X", ""),
    ]
    custom_header = (
        '\ufeffKäufer,InvoiceNo,InvoiceDate,StockCode,Quantity,"Price, net",Description'
    )
    custom_row = "7,1,3/7/2024 9:05,K,2,1.5,MUG"
    return {
        1: (defaults, [HEADER, *sales[:300], *sales[:20], *edge_cases]),
        2: (
            defaults,
            [",".join(f'"{name}"' for name in HEADER.split(",")), *sales[300:]],
        ),
        3: (
            ("Käufer", None, None, "Price, net", None),
            [custom_header, custom_row, custom_row],
        ),
        4: (defaults, [HEADER + ",Quantity,", valid + ",many,x", valid + ",NA,x"]),
        5: (("customerid", "", " Quantity", None, None), [HEADER, valid]),
        6: (defaults, [HEADER.replace(",", ";"), valid.replace(",", ";")]),
        7: (defaults, ['"' + HEADER, valid]),
        8: (defaults, [HEADER]),
        9: (defaults, []),
        10: (("Quantity", None, None, None, None), [HEADER, valid]),
        11: (defaults, ["", ""]),
    }


def make_requests():
    rfm_values = [
        (30, 10, 500.0),
        (0, 0, 0.0),
        (365, 8000, 80000.0),
        (300, 10, 100.0),
        (95, 14, 140.0),
        (366, 10, 500.0),
        (-1, 10, 500.0),
        (30, 10**10, 500.0),
        (30, 10, 80000.01),
        (30, 10, math.inf),
        (30, 10, math.nan),
        (None, 10**10, 500.0),
        (30, None, 500.0),
        (30, 10, None),
    ]
    rows = [(n, datetime(2025, 3, 1), *rfm) for n, rfm in enumerate(rfm_values)]
    return rows + rows[::2]


def tables():
    files = make_uploaded_files()
    lines = [
        (upload_id, line_no, text)
        for upload_id, (_, file_lines) in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    orphan_lines = [
        (90, 1, HEADER),
        (90, 2, "1,K,MUG,2,soon,1.5,204,X"),
        (91, 2, "no,header"),
    ]
    return {
        "invoice_lines": make_ledger(),
        "invoice_feed": make_feed(),
        "uploads": [
            (n, "a.csv", datetime(2025, 1, 1), *names)
            for n, (names, _) in files.items()
        ],
        "upload_lines": lines + orphan_lines,
        "segment_requests": make_requests(),
    }
