"""A small synthetic shop dataset with frequent nulls, ties, duplicates and boundary values.

Values are sampled from short lists so that they collide often. The raw input lines are
deliberately malformed to cover every validation rule in the loaders.
"""

from __future__ import annotations

import gzip
import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    ORDER_HEADER,
    create_arrow_table,
    at,
    make_customer,
    make_line_rows,
    make_order,
    make_payment,
)
from tillroll.sources import tables

# Year boundaries and times around New York's daylight saving time transitions.
_BASE_TIMESTAMPS = [
    "2024-12-31T23:59:59",
    "2025-01-01T00:00:00",
    "2025-03-08T02:30:00",
    "2025-03-09T01:45:00",
    "2025-11-02T01:30:00",
    "2025-12-31T23:59:59",
    "2026-01-01T00:00:00",
]
_OFFSET_SECONDS = [
    0,
    0,
    1,
    1800,
    1801,
    3599,
    3600,
    86_399,
    86_400,
    72 * 3600,
    30 * 86_400,
]
_MONTHS = [
    "2024-12",
    "2025-01",
    "2025-03",
    "2025-04",
    "2025-05",
    "2025-11",
    "2026-01",
    "2026-02",
]
_PRODUCTS = [
    "KETTLE",
    "kettle",
    "KETTLE ",
    'TV 24"; BLUE',
    "CAFÉ",
    "café",
    "a\\",
    "X\nY",
    "𝒜",
    "ｚ",
]
_PRICES = [10, 10, 10, "10.01", "0.05", 0, -5, 30, "30.01", 200, "3.33"]
_ORDER_IDS = [f"o{n}" for n in range(60)] + ["O1", "o1 ", "#o2"] + ["hot"] * 12


def _random_timestamp(rng: random.Random, offset_seconds: list[float]) -> str:
    return (
        at(rng.choice(_BASE_TIMESTAMPS)) + timedelta(seconds=rng.choice(offset_seconds))
    ).isoformat()


def _choice_or_null(rng: random.Random, values: list):
    return None if rng.random() < 0.08 else rng.choice(values)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Append exact duplicates and duplicates with another row's arrival month."""
    redelivered_rows = [
        (*row[:-1], rng.choice(rows)[-1]) for row in rng.sample(rows, 25)
    ]
    return rows + rng.sample(rows, 25) + redelivered_rows


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = [
        make_order(
            _choice_or_null(rng, _ORDER_IDS + [f"unpaid{n}" for n in range(10)]),
            _choice_or_null(rng, _PRODUCTS),
            _choice_or_null(rng, _PRICES),
            _choice_or_null(rng, [1, 1, 1, 2, 0, -1]),
            _choice_or_null(rng, [_random_timestamp(rng, _OFFSET_SECONDS)]),
            _choice_or_null(rng, ["AA", "aa", " AA ", "BB", "", "  "]),
            _choice_or_null(rng, [7] * 10 + list(range(-2, 24)) + [2**40]),
            rng.choice(_MONTHS),
        )
        for _ in range(260)
    ]
    null_price_order = make_order("priceless", price=None, customer=30)
    return [*_add_duplicates(rng, rows), null_price_order]


def _generate_payments(rng: random.Random) -> list[tuple]:
    offset_seconds = [
        *_OFFSET_SECONDS,
        -86_400,
        -86_400.000001,
        0.5,
        72 * 3600 + 0.000001,
    ]
    rows = [
        make_payment(
            _choice_or_null(rng, [*_ORDER_IDS, "stray"]),
            _choice_or_null(rng, ["CARD", "Card", " card", "SLIP", ""]),
            _choice_or_null(rng, [*_PRICES, "9.95", "-0.05"]),
            _choice_or_null(rng, [True, False]),
            _choice_or_null(rng, [_random_timestamp(rng, offset_seconds)]),
            _choice_or_null(
                rng,
                [
                    (
                        _choice_or_null(rng, [False] * 9 + [True]),
                        _choice_or_null(rng, [0.0, 0.1, 0.5, 1.0, 1.5, -0.1]),
                    )
                ],
            ),
            rng.choice(_MONTHS),
        )
        for _ in range(400)
    ]
    return [*_add_duplicates(rng, rows), make_payment("priceless")]


def _generate_portfolio(rng: random.Random) -> dict:
    return {
        asset: _choice_or_null(rng, _PRICES)
        for asset in rng.sample("abA", rng.randrange(4))
    }


def _customers(rng: random.Random) -> list[tuple]:
    tax_ids = [
        "000.000.000-00",
        "",
        "123.4",
        "01234567890",
        "012.345.678-90",
        " 1234567890",
    ]
    emails = ["A@b.example ", "a@b.example", "@b.example", "a@@b"]
    emails += ["a@b.", "a@.b", "a@b.c\n", "é@..."]
    rows = [
        make_customer(
            _choice_or_null(rng, list(range(0, 34))),
            _choice_or_null(
                rng, ["Ana", "ana", " Ana", "Ána", "晃 佐藤", "", 'Jo "J"\n']
            ),
            _choice_or_null(
                rng,
                ["1900-01-01", "1996-04-01", "1996-04-02", "2026-04-01", "2026-04-02"],
            ),
            _choice_or_null(rng, tax_ids + [f"111.222.333-{n}" for n in range(10, 60)]),
            _choice_or_null(rng, emails + [f"user{n}@shop.example" for n in range(30)]),
            _choice_or_null(
                rng, [rng.choices(["Art", " art", "Árt", "", None], k=rng.randrange(4))]
            ),
            _choice_or_null(rng, [_generate_portfolio(rng)]),
        )
        for _ in range(45)
    ]
    unchanged_customer = make_customer(
        40, "Bo", "1990-01-01", "1", "b@c.d", ["x", "y"], {"a": 1, "b": None}
    )
    return [
        *rows,
        *rows[:4],
        unchanged_customer,
        unchanged_customer,
        make_customer(41, "Cy", interests=[], portfolio={}),
    ]


_VALID_ORDER_LINES = [
    "n1;KETTLE;10.5;2;2026-04-01T10:00:00;AA;1",
    'n2;"TV 24""; BLUE";+7;-1;2026-03-08T02:30:00.25; aa ;007',
    'o1;"";;;;;',
    ";MUG;1.00;1;2026-04-02T00:00:00;BB;2",
    "n1;KETTLE;11.5;2;2026-04-01T10:00:00;AA;40",
]
_MALFORMED_ORDER_LINES = [
    "f1;MUG;26,04;1;2026-04-01T10:00:00;AA;1",
    "f2;MUG; 1;1.5;2026-04-01T10:00:00;AA;1",
    "f3;MUG;1;9223372036854775808;2026-04-01T10:00:00;AA;1",
    "f4;MUG;1;1;2026-02-30T10:00:00;AA;1",
    "f5;MUG;1;1;01/04/2026 10:00;AA;C-1",
    'f6;MUG;1;1;2026-04-01T10:00:00;AA;"C;1"',
    "f7;MUG;12345678901234567;1;2026-04-01T10:00:00;AA;1",
    "f8;MUG;3",
    "f9;MUG;1;1;2026-04-01T10:00:00;AA;1;extra",
    ORDER_HEADER,
]
ORDER_FILES = {
    "2026-04-sound.csv": [
        ORDER_HEADER,
        *_VALID_ORDER_LINES,
        "",
        "   ",
        _VALID_ORDER_LINES[1],
    ],
    "2026-05-lower.csv": [
        ORDER_HEADER.lower().replace("uf", '"Uf"'),
        "hot;PAN;2;2;;CC;3",
    ],
    "2026-05-faulty.csv": [
        ORDER_HEADER,
        *_MALFORMED_ORDER_LINES,
        _VALID_ORDER_LINES[0],
    ],
    "only-header.csv": [ORDER_HEADER],
    "swapped.csv": [
        "ID_PEDIDO;UF;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;PRODUTO;ID_CLIENTE"
    ],
    "wider.csv": [f"{ORDER_HEADER};CANAL;;CANAL", f"{_VALID_ORDER_LINES[0]};app"],
    "padded.csv": [f"{ORDER_HEADER} ", _VALID_ORDER_LINES[0]],
    "blank-first.csv": [" ", _VALID_ORDER_LINES[0]],
    "headless.csv": [None, _VALID_ORDER_LINES[0]],
}
EMPLOYEE_FILES = {
    "staff.csv": [
        "id,nome,cargo,salario,cod_bonus",
        '1,"Silva, Jo ""J""",Analyst,5000.01,0101',
        "01,Bo,Analyst,100.01,101",
        "T3,Cy,,R$ 1,101",
        "4,Di,Clerk,10,101 ",
        "5,Ed,Clerk,10,+101",
        "6,Fa,Clerk,,00101",
        "7,Gi,Clerk,10,101.0",
        "8,Ha,Clerk,10,A101,extra",
        "9,Io,clerk",
        "",
        ",,,,",
        '-0,Ju,Clerk,10,"101"',
    ],
    "nobody.csv": ["id,nome"],
}

_BASE_PAYMENT = {
    "id_pedido": "n1",
    "forma_pagamento": "CARD",
    "valor_pagamento": 21.0,
    "status": True,
    "data_processamento": "2026-03-08T02:30:00.000001",
    "avaliacao_fraude": {"fraude": False, "score": 0.12},
}
_INVALID_JSON_LINES = [
    "",
    "  ",
    "timed out",
    '{"id": 1',
    "[1]",
    "null",
    '{"id": 1} x',
    "{}{}",
]
PAYMENT_FILES = {
    "payments.json": [
        *(
            json.dumps(_BASE_PAYMENT | overrides)
            for overrides in [
                {},
                {"id_pedido": 17, "valor_pagamento": 3, "parcelas": 2},
                {"id_pedido": True, "forma_pagamento": ["CARD"]},
                {"valor_pagamento": "21.0", "parcelas": 2.5},
                {"valor_pagamento": 10**17, "nota": None},
                {"status": "true", "Status": False},
                {"status": 1, "data_processamento": 1700000000},
                {"data_processamento": "2026-02-30T00:00:00"},
                {"avaliacao_fraude": "down"},
                {"avaliacao_fraude": {"fraude": "maybe", "score": 1}},
                {
                    "avaliacao_fraude": {
                        "fraude": True,
                        "score": "0.5",
                        "motivo": {"a": 1},
                    }
                },
                dict.fromkeys(_BASE_PAYMENT),
            ]
        ),
        " {} ",
    ],
    "noise.json": _INVALID_JSON_LINES,
    "blank.json": [""],
}

_BASE_CUSTOMER = {
    "id": 40,
    "nome": "Bo",
    "data_nasc": "1990-01-01",
    "cpf": "1",
    "email": "b@c.d",
    "interesses": ["x", "y"],
    "carteira_investimentos": {"b": None, "a": 1.0},
}
CUSTOMER_FILES = {
    "a.json": [
        *(
            json.dumps(_BASE_CUSTOMER | overrides)
            for overrides in [
                {"nome": "Superseded"},
                {
                    "id": 1,
                    "nome": "Ána 晃",
                    "cpf": 12345678901,
                    "interesses": ["x", None, 5],
                },
                {"id": 2, "interesses": "x, y"},
                {"id": 3, "interesses": ["x", True]},
                {"id": 4, "carteira_investimentos": {"a": 1, "b": "secret"}},
                {"id": 5, "data_nasc": "01/02/1990", "Email": "other@c.d"},
                {"id": "7"},
                {"id": 7.0},
                {"id": 2**63},
                {"id": None},
                {"id": 99, "interesses": [], "carteira_investimentos": {}},
            ]
        ),
        *_INVALID_JSON_LINES,
    ],
    "b.json": [
        json.dumps(_BASE_CUSTOMER),
        '{"id": 41, "nome": "Cy", "interesses": []}',
    ],
}


def _gzip_lines(lines: list[str]) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode(), mtime=0)


_VALID_UPLOAD = _gzip_lines(ORDER_FILES["2026-04-sound.csv"])
UPLOADS = {
    "sound": _VALID_UPLOAD,
    "two-members": _gzip_lines([ORDER_HEADER]) + _gzip_lines(_VALID_ORDER_LINES),
    "no-last-line-end": gzip.compress(
        f"{ORDER_HEADER}\n{_VALID_ORDER_LINES[0]}".encode()
    ),
    "missing": None,
    "zero-bytes": b"",
    "no-text": _gzip_lines([]),
    "only-header": _gzip_lines(["wrong", " "]),
    "cut": _VALID_UPLOAD[:-5],
    "wrong-checksum": _VALID_UPLOAD[:-8] + b"\0\0\0\0" + _VALID_UPLOAD[-4:],
    "trailing-text": _VALID_UPLOAD + b"more",
    "plain": ORDER_HEADER.encode(),
    "faulty": _gzip_lines(ORDER_FILES["2026-05-faulty.csv"]),
    "wrong-header": _gzip_lines(ORDER_FILES["padded.csv"]),
}


def write_tables(folder: Path, seed: int | None) -> str:
    """Write the shop tables to ``folder`` as Parquet. All tables are empty if ``seed`` is None."""
    rng = random.Random(seed)
    rows_by_table = {
        "shop_orders": _generate_orders(rng),
        "shop_payments": _generate_payments(rng),
        "shop_customers": _customers(rng),
        "order_csv_lines": make_line_rows(ORDER_FILES),
        "payment_json_lines": make_line_rows(PAYMENT_FILES),
        "customer_json_lines": make_line_rows(CUSTOMER_FILES),
        "employee_csv_lines": make_line_rows(EMPLOYEE_FILES),
        "order_archives": list(UPLOADS.items()),
    }
    rows_by_table["counter_customers"] = [
        (row[0] and -row[0], *row[1:5]) for row in rows_by_table["shop_customers"]
    ]
    for name, schema in tables.SCHEMAS.items():
        rng.shuffle(rows_by_table[name])
        table = create_arrow_table([] if seed is None else rows_by_table[name], schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
