"""A small synthetic marketplace dataset covering edge cases and data quality problems.

Values are drawn from short lists, so ties, duplicates and conflicts are frequent.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from starmill import schemas

BLANKS = [None, "", "  "]
CITIES = [
    "São João",
    "sao joao",
    " SÃO JOÃO ",
    'Vila, "Alta"',
    "\tporto",
    "x" * 120,
    "😀",
]
STATES = ["AA", "aa", " AA ", "BB", "CC"]
PREFIXES = ["01001", " 01001", "1001", "02002", "03003", "99999"]
CATEGORIES = [
    "livros",
    "LIVROS ",
    "lívros",
    " livros",
    "jogos",
    "casa",
    "sem_nome",
    "inconnu",
]
MEASURES = ["1", "20", "300", "225.5", "-0.5", " 40 ", "+7"]
MEASURES += ["12,5", "1e3", "5.", "2147483647.5", "0"]
STATUSES = ["delivered"] * 5 + [
    "DELIVERED ",
    "délivered",
    " delivered",
    "shipped",
    "canceled",
]
PAYMENT_TYPES = ["cartao", "CARTÃO ", "vale", " vale", "non renseigne"]
AMOUNTS = ["10.00"] * 4 + ["0.00", "0.01", "-10.00", "33.33", "250.55"]
EDGE_CASE_TIMESTAMPS = [
    "2017-10-15 00:30:00",
    "2018-2-17 23:30",
    " 2017-11-5 7 ",
    "2016-01-01",
    "2019-12-31 23:59:59",
    "2020-01-01",
    "1000-01-01",
    "9999-12-31",
    "2017-02-30",
    "05-03-2017",
    "2017-03-05T10:00:00",
    "2017-03-05 24:00:00",
    "2017-03-05\n",
]
EDGE_CASE_COORDINATES = [0.0, -0.0, -10.0001, -10.0002, 90.0, 181.0, float("nan")]
FILE_NAMES = ["plain.csv", "_hidden 100%+é*.csv", "a/b=c.csv"]


def tables(seed: int) -> dict:
    rng = Random(seed)
    choice = rng.choice

    def make_id(prefix: str, count: int) -> str:
        """Return a random ID. The first is a hot key; the last two are orphan references."""
        return f"{prefix}{0 if rng.random() < 0.2 else rng.randrange(count + 2)}"

    def make_amount() -> Decimal:
        return Decimal("9999999999.99" if rng.random() < 0.02 else choice(AMOUNTS))

    def make_timestamp() -> datetime:
        return datetime(2017, 3, 1) + timedelta(
            days=15 * rng.randrange(40), hours=choice([0, 0, 9])
        )

    def make_timestamp_str(base: datetime, *days: int) -> str:
        return (
            choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.12
            else str(base + timedelta(days=choice(days)))
        )

    def make_address() -> tuple:
        return choice(PREFIXES), choice(CITIES), choice(STATES)

    def make_customer(customer_id: str) -> tuple:
        return (
            customer_id,
            choice([f"u{rng.randrange(150)}", customer_id, "c1"]),
            *make_address(),
        )

    def make_order(order_id: str) -> tuple:
        base = make_timestamp()
        day_offsets = [(0,), (0, 1, -1), (2, 3), (0, 5, 10, 11, 17, 18, -2), (10,)]
        timestamps = [make_timestamp_str(base, *days) for days in day_offsets]
        if rng.random() < 0.2:
            timestamps[3] = None
        return order_id, make_id("c", 40), choice(STATUSES), *timestamps

    def make_item(order_id: str, item_id: int) -> tuple:
        deadline = make_timestamp_str(make_timestamp(), 2)
        return (
            order_id,
            item_id,
            make_id("p", 25),
            make_id("s", 14),
            deadline,
            make_amount(),
            make_amount(),
        )

    def make_review() -> tuple:
        sent_at = make_timestamp()
        message = choice(
            ["bom", 'ruim, "muito"', "a\r\n\r\nb\n", "fim :\\", '"', "📦 " * 3000]
        )
        score = choice([1, 2, 3, 4, 5, 5, 0, 9])
        ids = make_id("r", 200), make_id("o", 150)
        return (
            *ids,
            score,
            "título",
            message,
            make_timestamp_str(sent_at, 0),
            make_timestamp_str(sent_at, 1, 7, 8),
        )

    def make_geolocation() -> tuple:
        coordinates = [rng.uniform(-30, 0)] * 6 + EDGE_CASE_COORDINATES
        return (
            choice(PREFIXES[:-1]),
            choice(coordinates),
            choice(coordinates),
            choice(CITIES),
            choice(STATES),
        )

    def inject_blanks(row: tuple, rate: float) -> tuple:
        return tuple(
            (
                (choice(BLANKS) if isinstance(v, str) else None)
                if rng.random() < rate
                else v
            )
            for v in row
        )

    def inject_dirty_data(rows: list) -> list:
        rows = [inject_blanks(row, 0.03) for row in rows]
        rows += [choice(rows[1:]) for _ in range(len(rows) // 8)]
        rows += [inject_blanks(choice(rows[1:]), 0.3) for _ in range(len(rows) // 12)]
        rows.append((None,) * len(rows[0]))
        return rng.sample(rows, len(rows))

    def make_change_log(rows: list) -> list:
        log = []
        for change_id, (key, *payload) in zip(
            rng.sample(range(10_000), len(rows)), rows, strict=True
        ):
            changed_at = make_timestamp() + timedelta(microseconds=choice([0, 0, 0, 1]))
            captured_at = changed_at + timedelta(hours=choice([0, 24, 25, 6000, -6000]))
            key = choice(["", " "]) if rng.random() < 0.02 else key
            envelope = change_id, choice("IIUUUUDd"), changed_at, captured_at
            log.append((*envelope, key, *inject_blanks(payload, 0.05)))
        return log + rng.sample(log, len(log) // 5)

    customer_updates = [make_customer(make_id("c", 45)) for _ in range(60)]
    lines = [
        make_item(f"o{n}", item_id)
        for n in range(152)
        for item_id in range(1, rng.randrange(5))
    ]
    lines += [make_item("o1", n * 40_000) for n in range(-20, 20)]
    staging_tables = {
        schemas.STG_CUSTOMERS: inject_dirty_data(
            [make_customer(f"c{n}") for n in range(40)]
        ),
        schemas.STG_SELLERS: inject_dirty_data(
            [(f"s{n}", *make_address()) for n in range(14)]
        ),
        schemas.STG_PRODUCTS: inject_dirty_data(
            [
                (f"p{n}", choice(CATEGORIES), *rng.choices(MEASURES, k=7))
                for n in range(25)
            ]
        ),
        schemas.STG_TRANSLATIONS: [
            ("livros", "books"),
            ("Livros ", "Books"),
            ("jogos", "home"),
            ("casa", "home"),
            ("sem_nome", " "),
            ("", "blank"),
        ],
        schemas.STG_ORDERS: inject_dirty_data(
            [make_order(f"o{n}") for n in range(150)]
        ),
        schemas.STG_ITEMS: inject_dirty_data(lines),
        schemas.STG_PAYMENTS: inject_dirty_data(
            [
                (make_id("o", 150), 1, choice(PAYMENT_TYPES), n % 4, make_amount())
                for n in range(300)
            ]
        ),
        schemas.STG_REVIEWS: inject_dirty_data([make_review() for _ in range(200)]),
    }
    return {
        **staging_tables,
        schemas.STG_GEOLOCATION: inject_dirty_data(
            [make_geolocation() for _ in range(120)]
        ),
        schemas.CDC_ORDERS: make_change_log(
            [make_order(make_id("o", 80)) for _ in range(250)]
        ),
        schemas.CDC_CUSTOMERS: make_change_log(rng.choices(customer_updates, k=160)),
        schemas.CSV_LINES: _as_csv_lines(staging_tables, rng),
    }


def _as_csv_lines(staging_tables: dict, rng: Random) -> list:
    """Serialize rows as CSV lines with mixed quoting and line endings, and some malformed records."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        if not isinstance(value, str | None) and rng.random() < 0.06:
            text = rng.choice(
                ["12,50", " 7 ", "+3", "9.905", "1e2", ".5", "99999999999", "  "]
            )
        needs_quotes = any(char in text for char in ',"\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else text
        )

    lines = [
        ("not_a_dataset", "plain.csv", 1, "a,b"),
        ("orders", "only_header.csv", 1, "x"),
    ]
    for dataset, table in schemas.DATASETS.items():
        for file_index, file_name in enumerate(FILE_NAMES):
            text = rng.choice(["", "\ufeff", "\r\n", "\ufeff\r\n"])
            for row in [
                table.columns,
                *staging_tables[table][file_index :: len(FILE_NAMES)],
            ]:
                row = rng.choices([row, row[:-1], (*row, "one\nmore")], [40, 1, 1])[0]
                text += ",".join(map(format_field, row)) + rng.choice(
                    ["\n", "\r\n", "\n\n", "\r\n\r\n"]
                )
            lines += [
                (dataset, file_name, n, line)
                for n, line in enumerate(text.split("\n")[:-1], 1)
            ]
    return rng.sample(lines, len(lines))
