"""Small synthetic test tables covering edge cases: nulls, ties, duplicates, hot keys and malformed text."""

import json
import math
import random
from datetime import date, datetime, timedelta

_PIZZAS = [
    "ember_house",
    "cali_ckn",
    "funghi",
    "funghj",
    "tonno",
    "diavola",
    "火山_special",
    "volcán",
    "🍕",
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Funghi",
    "tonno ",
    "\xa0Ember House",
    "emberhuose",
    "volcan",
    "￮",
    "x" * 70,
]
_CATEGORIES = ["meat", "fish", "garden", "Garden ", "", "é" * 50]
_INGREDIENT_ENTRIES = [
    "provolone",
    " Provolone",
    "ham",
    "HAM",
    "egg",
    "olive",
    "basil",
    "tuna",
    "ñora",
    "ÑORA",
    "",
    None,
]
_INVALID_DATES = [
    None,
    "2014-02-30",
    "2015-1-02",
    "2015-01-02 ",
    "2015-01-03x",
    "2015-01-04\n",
    "0000-01-01",
    "n/a",
]
_TIMES = [
    "00:00:00",
    "00:05:00",
    "02:00:00",
    "04:00:01",
    "18:27:50",
    "18:42:50",
    "23:50:01",
    "23:59:59",
]
_INVALID_TIMES = [None, "24:00:00", "7pm", "1:00:00", "12:00:60", "12:00:00\n"]
_HEADER = "order_id,order_date,order_time,pizza_name,quantity,price"
_HEADERS = {
    "plain.csv": _HEADER,
    "swapped.csv": "order_id,order_date,order_time,pizza_name,price,quantity",
    "loud.csv": ' ORDER_ID ,"order_date",,pizza_name,pizza_name,"a,b",price',
    "headless.csv": None,
}
_EDGE_CASE_LINES = [
    "",
    "   ",
    ",,,,,",
    '"","","","","",""',
    _HEADER,
    "till offline",
    "7,2015-01-02",
    '7,2015-01-02,12:00:00,"say ""hi"", twice",1,5.',
    "+7,2015-01-02,12:00:00, tonno ,-0,.5,extra",
    '9223372036854775808,2015-01-02,12:00:00,back\\slash,2147483648,"7,50"',
    "7,2015-01-02,12:00:00,tonno,1.5,1e3",
    "7,2015-01-02,12:00:00,tonno, 1,NaN",
    "#7,2015-01-02,12:00:00,tonno,١,.",
    "7,2015-01-02,12:00:00,tonno,1,1.2.3",
]
_EDGE_CASE_DOCUMENTS = [
    "",
    " \n",
    "[]",
    "[null]",
    '[1, true, [2.5, {"deep": [[]]}]]',
    '{"pizza_name": "tonno", "ingredients": []}',
    '{"pizza_name": "a"}\n{"pizza_name": "b"}',
    '[{"pizza_name": "tonno", "ingredients": ["tuna"]}',
    '[{"pizza_name": "tonno", "ingredients": ["tuna"]}] []',
    '[{"pizza_name": "tonno", "ingredients": ["tuna"]}, {"pizza_name": "a", "ingredients": "tuna"}]',
    '[{"pizza_name": 7, "ingredients": ["tuna"]}]',
    '[{"pizza_name": "tonno", "ingredients": ["tuna", 7]}]',
    '[{}, {"Pizza_Name": "tonno", "ingredients": [null], "meta": {"pizza_name": 1}}]',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    sales = _generate_order_lines(rng, range(-20, 420))
    return {
        "pizza_sales": sales,
        "sales_csv_lines": _generate_csv_lines(rng, sales),
        "sales_uploads": _uploads(rng, sales),
        "pizza_categories": [
            (name, rng.choice(_CATEGORIES))
            for name in rng.choices([*_PIZZAS, "", "old"], k=14)
        ],
        "pizza_ingredients": [
            (name, _random_ingredients(rng)) for name in _generate_menu_names(rng)
        ],
        "ingredient_files": _generate_json_files(rng),
        "category_loads": _loads(rng),
        "question_requests": _generate_requests(rng),
    }


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _random_day(rng: random.Random) -> date:
    return date(2015, 1, 2) + timedelta(
        rng.choice([0, 2, rng.randint(-70, 25), rng.randint(-70, 25)])
    )


def _random_name(rng: random.Random) -> str | None:
    return _maybe_edge_case(
        rng, rng.choice(_PIZZAS + _PIZZAS[:1] * 3), _EDGE_CASE_NAMES
    )


def _generate_order_lines(
    rng: random.Random, order_ids: range | list[int]
) -> list[tuple]:
    lines = []
    for base_id in order_ids:
        order_id = (
            100
            if rng.random() < 0.3
            else _maybe_edge_case(rng, base_id, [None, 2**62 + base_id])
        )
        day = _maybe_edge_case(rng, _random_day(rng).isoformat(), _INVALID_DATES)
        time = _maybe_edge_case(rng, rng.choice(_TIMES), _INVALID_TIMES)
        for _ in range(rng.randint(1, 4)):
            name = _random_name(rng)
            quantity = _maybe_edge_case(
                rng, rng.choice([1, 1, 1, 2, 3]), [None, 0, -2, 40]
            )
            edge_case_prices = [
                None,
                0.0,
                -10.0,
                2.0,
                50.0,
                1000.0,
                1.005,
                0.004,
                10.125,
            ]
            price = _maybe_edge_case(
                rng, rng.choice([10.0, 10.0, 12.45, 20.0]), edge_case_prices
            )
            if name == "￮":
                quantity = 2**31 - 1
                price = rng.choice([math.nan, math.inf, -math.inf, 10.0])
            lines += [(order_id, day, time, name, quantity, price)] * _maybe_edge_case(
                rng, 1, [2, 3]
            )
    return lines


def _uploads(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    rows = []
    for upload_id in rng.sample(range(300), 300):
        order_id = rng.randrange(380, 470)
        existing_lines = [line for line in sales if line[0] == order_id]
        lines = (
            existing_lines
            if existing_lines and rng.random() < 0.5
            else _generate_order_lines(rng, [order_id])
        )
        received_at = datetime(2015, 1, 3, rng.choice([0, 1, 1, 2])) + timedelta(
            microseconds=rng.choice([0, 0, 1])
        )
        rows += [(upload_id, received_at, *line) for line in lines]
    return rows


def _generate_csv_lines(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    def to_csv_line(row: tuple) -> str:
        return ",".join(
            "" if value is None else str(value).strip("\n") for value in row
        )

    rows = [("only_header.csv", 1, _HEADER)]
    for file_name, header in _HEADERS.items():
        lines = [header, *_EDGE_CASE_LINES, *map(to_csv_line, rng.choices(sales, k=60))]
        rows += [
            (file_name, line_number, line)
            for line_number, line in enumerate(lines, 1)
            if line is not None
        ]
    return rng.sample(rows, len(rows))


def _generate_menu_names(rng: random.Random) -> list[str | None]:
    return [
        None,
        *rng.choices(_PIZZAS, k=14),
        *(f"special_{index}" for index in range(40)),
    ]


def _random_ingredients(rng: random.Random) -> list[str | None] | None:
    return _maybe_edge_case(
        rng, rng.choices(_INGREDIENT_ENTRIES, k=rng.randint(1, 7)), [None, [], [None]]
    )


def _generate_json_files(rng: random.Random) -> list[tuple]:
    menus = [
        [
            {"pizza_name": _random_name(rng), "ingredients": _random_ingredients(rng)}
            for _ in range(5)
        ]
        for _ in range(12)
    ]
    texts = [*_EDGE_CASE_DOCUMENTS, *(json.dumps(menu, indent=1) for menu in menus)]
    return [
        (f"{index}.json", datetime(2015, 2, rng.randint(1, 3)), text)
        for index, text in enumerate(texts)
    ]


def _loads(rng: random.Random) -> list[tuple]:
    return [
        (
            load_id,
            datetime.fromisoformat(
                f"{_random_day(rng)} {rng.choice(_TIMES)}.00000{rng.choice('001')}"
            ),
            _random_name(rng),
            _maybe_edge_case(
                rng, rng.choice(_CATEGORIES[:2] + _CATEGORIES), [None, "é" * 51]
            ),
        )
        for load_id in range(120)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            _maybe_edge_case(
                rng,
                rng.choice(["pizza_orders", "ingredients_at", "category_ranking"]),
                [None, "other"],
            ),
            _random_name(rng),
            _maybe_edge_case(rng, _random_day(rng), [None, date(1, 1, 1)]),
            _maybe_edge_case(rng, _random_day(rng), [None, date(9999, 12, 31)]),
            _maybe_edge_case(rng, rng.choice(_TIMES), _INVALID_TIMES),
        )
        for request_id in range(150)
    ]
