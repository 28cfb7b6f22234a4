"""Generate small lender tables covering the edge cases their constraints allow.

All data is synthetic, including the malformed numbers and corrupted files.
"""

from __future__ import annotations

import math
import os
import random
from datetime import date, timedelta
from pathlib import Path

from loanloom import schemas
from loanloom.schemas import CATEGORICAL_FEATURES, DELIVERED_COLUMNS, NUMERIC_FEATURES
from tests.support import NOON, run_sql, write_table

POOLED_LOAN = 7
STORED_IDS = [*range(-3, 90), 2**40 + 1, 2**63 - 1, -(2**63)]
NEW_IDS = list(range(100, 150))
DUE_DAYS = [1, 0, -1, -90, -91, -180, -365, -730, -731]

TEXTS = [
    "a",
    "A",
    "a ",
    " a",
    "",
    "NA",
    "É",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "～",
    "😀",
    None,
]
TRICKY_TEXTS = [
    'say "x", twice',
    "two\nlines",
    "cr\r\nlf\r",
    "it's ${x} \\n\\",
    "#tag",
    '"',
]
MALFORMED_NUMBERS = [
    "",
    " ",
    "1e3",
    "12.7",
    "5.",
    ".5",
    "-4.0",
    "1,250",
    "$4",
    "\t5",
    "5\n",
    "９",
    None,
]
EXTREME_INTEGERS = ["2147483647", "-2147483648", "2147483648", "9223372036854775808"]
EXTREME_AMOUNTS = ["1.005", "-1.005", "9999999999999999.995", "0" * 50 + "7", " +3. "]


def write_all_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    stored_payments = _make_stored_payments(rng)
    tables = (
        (schemas.CLIENTS, _make_clients(rng)),
        (schemas.LOANS, _make_loans(rng)),
        (schemas.PAYMENTS, stored_payments),
        (schemas.APPLICATION_FEED, _make_applications(rng)),
        (schemas.PAYMENT_FEED, _make_raw_payments(rng, stored_payments)),
        (schemas.SCORES, _make_scores(rng)),
        (schemas.SCORE_UPLOADS, _make_score_uploads(rng)),
        (schemas.SCORE_REQUESTS, _make_score_requests(rng)),
        (schemas.MODEL_TERMS, _make_model_terms(rng)),
        (schemas.LANDING_FILES, _make_landing_files(rng)),
    )
    for spec, rows in tables:
        rng.shuffle(rows)
        write_table(data_dir, spec, rows)
    write_table(data_dir, schemas.REKEYED_FEED, _make_rekeyed_applications(rng))
    write_table(
        data_dir,
        schemas.LOAN_DATES,
        [(n, _random_date(rng)) for n in STORED_IDS[3:] + NEW_IDS[:9]],
    )
    defaults = [
        (n, _random_date(rng), _random_amount(rng), _random_date(rng))
        for n in STORED_IDS[6:] + NEW_IDS[:3]
    ]
    write_table(data_dir, schemas.LOAN_DEFAULTS, defaults)
    recoveries = [
        (n, rng.randrange(110), _random_date(rng), _random_amount(rng))
        for n in range(150)
    ]
    write_table(data_dir, schemas.LOAN_RECOVERIES, recoveries + recoveries[:50])


def unpack_landing(data_dir: str, root: Path) -> None:
    """Write the archived landing files to disk, with modification times ordered by file ID."""
    for file in run_sql("SELECT * FROM landing_files", data_dir).to_pylist():
        path = root / file["folder"] / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
        os.utime(path, (NOON.timestamp() + file["file_id"],) * 2)


def format_csv(
    header: list[str], rows: list[list[str | None]], line_ending: str = "\n"
) -> str:
    def escape_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        )

    return "".join(
        ",".join(map(escape_field, row)) + line_ending for row in [header, *rows]
    )


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.12
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _random_amount(rng: random.Random) -> float | None:
    return _maybe_replace(rng, rng.randrange(1, 40) * 25.25, [None, 0, -10])


def _random_number_format(rng: random.Random, number: int | None) -> str | None:
    if number is None:
        return None
    return _maybe_replace(rng, str(number), [f" {number} ", f"{number:+06d}"])


def _random_timestamp(rng: random.Random) -> object:
    return NOON + timedelta(hours=12 * rng.randrange(6))


def _random_date(rng: random.Random) -> date | None:
    edge_cases = [
        None,
        date(2025, 2, 28),
        date(2025, 3, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    return _maybe_replace(
        rng, date(2022, 1, 1) + timedelta(rng.randrange(1100)), edge_cases, 0.25
    )


def _make_clients(rng: random.Random) -> list[tuple]:
    return [
        (
            client_id,
            rng.choice(["M", "F", "", None]),
            _maybe_replace(rng, _random_amount(rng), [1e9], 0.02),
            rng.choice(TEXTS),
            rng.choice(TRICKY_TEXTS),
            rng.choice([1, 2, 3, None]),
        )
        for client_id in [*STORED_IDS, *NEW_IDS[:5]]
    ]


def _make_loans(rng: random.Random) -> list[tuple]:
    return [
        (
            loan_id,
            _maybe_replace(rng, loan_id if loan_id in STORED_IDS else 1, [1]),
            rng.choice(["Cash", "Cash", "Cash", "cash", None, None, None]),
            _random_amount(rng),
            12,
            None,
            rng.choice([0, 0, 1, 1, None]),
        )
        for loan_id in [*STORED_IDS, NEW_IDS[5]]
    ]


def _make_stored_payments(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_replace(rng, rng.choice(STORED_IDS[20:]), [POOLED_LOAN], 1 / 3),
            _maybe_replace(rng, rng.randrange(1, 9), [None], 0.05),
            _maybe_replace(rng, rng.choice(DUE_DAYS), [None], 0.05),
            _maybe_replace(rng, rng.randrange(-3, 0), [None]),
            _random_amount(rng),
            _random_amount(rng),
            rng.choice([0, 0, 0, 0, 1, 29, 30, 60, 90, -7, None]),
        )
        for _ in range(700)
    ]
    return [
        (payment_id, *row) for payment_id, row in enumerate(rows + rows[:40], start=-5)
    ]


def _make_application(rng: random.Random, application_id: int) -> list[str | None]:
    def random_raw_amount() -> str | None:
        return _maybe_replace(
            rng, str(rng.randrange(900)), MALFORMED_NUMBERS + EXTREME_AMOUNTS
        )

    return [
        _maybe_replace(
            rng,
            _random_number_format(rng, application_id),
            MALFORMED_NUMBERS + EXTREME_INTEGERS,
        ),
        rng.choice(["0", "0", "1", " +01", "2", "1.0", None]),
        _maybe_replace(rng, "Cash", ["p" * 50, "p" * 50 + " ", "😀" * 50, None]),
        rng.choice(["M", "F", "m", "F ", None]),
        *(random_raw_amount() for _ in range(4)),
        _maybe_replace(rng, rng.choice(TEXTS), ["e" * 100, "e" * 101], 0.04),
        rng.choice(TRICKY_TEXTS),
        _maybe_replace(rng, "2", MALFORMED_NUMBERS + EXTREME_INTEGERS),
        rng.choice(TEXTS),
        rng.choice(TRICKY_TEXTS),
    ]


def _make_applications(rng: random.Random) -> list[tuple]:
    ids = [*NEW_IDS, *NEW_IDS[30:], *STORED_IDS[:15]]
    rows = [_make_application(rng, application_id) for application_id in ids]
    return [
        (*row, rng.randrange(1, 13), _random_timestamp(rng)) for row in rows + rows[:30]
    ]


def _make_rekeyed_applications(rng: random.Random) -> list[tuple]:
    """Return three variants of each application, mostly differing only in case and trailing spaces."""
    rows = []
    for application_id in range(140, 200):
        row = _make_application(rng, application_id)
        for _ in range(3):
            variant = list(row)
            for index in (2, 3, 8, 9):
                if text := row[index]:
                    equivalent_text = rng.choice(
                        [text, text.upper(), text + " ", text.lower() + " " * 120]
                    )
                    variant[index] = _maybe_replace(
                        rng, equivalent_text, [" " + text, text + "\t", None], 0.03
                    )
            rows.append((*variant, 1, NOON))
    return rows


def _make_raw_payment(rng: random.Random, key: tuple) -> list[str | None]:
    edge_cases = MALFORMED_NUMBERS + EXTREME_INTEGERS
    return [
        *(
            _maybe_replace(rng, _random_number_format(rng, part), edge_cases)
            for part in key
        ),
        *(
            _maybe_replace(
                rng, rng.choice(["0", "5", "7.5"]), edge_cases + EXTREME_AMOUNTS
            )
            for _ in "dp"
        ),
        rng.choice(TEXTS),
    ]


def _random_payment_key(rng: random.Random) -> tuple:
    loan_id = _maybe_replace(rng, rng.randrange(80, 160), [POOLED_LOAN], 1 / 3)
    return (
        loan_id,
        rng.randrange(1, 3),
        rng.choice([-100, -60]),
        rng.choice([-100, -30, 0]),
    )


def _make_raw_payments(rng: random.Random, stored_payments: list[tuple]) -> list[tuple]:
    keys = [_random_payment_key(rng) for _ in range(600)] + [
        row[1:5] for row in stored_payments[:80]
    ]
    rows = [_make_raw_payment(rng, key) for key in keys]
    rows.append(["7", "1", "-2147483648", "2147483647", "1", "1", None])
    return [
        (
            *row,
            rng.randrange(0, 14),
            _maybe_replace(rng, _random_timestamp(rng), [None]),
        )
        for row in rows + rows[:60]
    ]


def _random_score(rng: random.Random) -> float | None:
    return _maybe_replace(
        rng, rng.random(), [0.0, 0.3, 0.5, 0.5, 0.7, 1.0, -0.1, 1.5, None], 0.5
    )


def _make_scores(rng: random.Random) -> list[tuple]:
    return [
        (loan_id, _random_score(rng)) for loan_id in [*STORED_IDS[8:], *NEW_IDS[:12]]
    ]


def _make_score_uploads(rng: random.Random) -> list[tuple]:
    rows = [
        (loan_id, 4, _random_score(rng), _random_timestamp(rng))
        for loan_id in range(20, 110)
    ]
    for run_no in (-1, 2, 9):
        rows += [
            (
                _maybe_replace(rng, rng.randrange(100), [None]),
                run_no,
                _maybe_replace(rng, _random_score(rng), [math.nan, math.inf]),
                _random_timestamp(rng),
            )
            for _ in range(150)
        ]
    return [*rows, (1, 3, math.nan, NOON), (2, 7, 0.2, NOON), (2, 7, 0.2, NOON)]


def _make_score_requests(rng: random.Random) -> list[tuple]:
    edge_cases = [None, math.nan, math.inf, -math.inf, -0.0, 1e6]
    rows = [
        (
            request_id,
            _random_timestamp(rng),
            *(
                _maybe_replace(rng, float(rng.randrange(30)), edge_cases)
                for _ in NUMERIC_FEATURES
            ),
            *(
                rng.choice(TEXTS + TRICKY_TEXTS + ["M", "Cash"])
                for _ in CATEGORICAL_FEATURES
            ),
        )
        for request_id in range(60)
    ]
    return rows + rows[:20]


def _make_model_terms(rng: random.Random) -> list[tuple]:
    rows = [("intercept", "", "", "", 0.0, 1.0)]
    for name in [*NUMERIC_FEATURES[:-1], "income"]:
        rows.append(
            ("numeric", name, "", "", float(rng.randrange(5)), rng.uniform(20, 900))
        )
    for name in CATEGORICAL_FEATURES[1:]:
        for category in ["a", "a", "", "Cash", *TRICKY_TEXTS[:4]]:
            rows.append(
                ("category", name, category, rng.choice(["a", "", "b"]), 0.0, 1.0)
            )
    return [
        (f"term {index}", *row, rng.uniform(-1, 1)) for index, row in enumerate(rows)
    ]


def _make_landing_files(rng: random.Random) -> list[tuple]:
    application_header, payment_header = (
        list(map(str.upper, names)) for names in DELIVERED_COLUMNS.values()
    )

    def make_applications_csv(ids: range, line_ending: str = "\n") -> str:
        return format_csv(
            application_header,
            [_make_application(rng, app_id) for app_id in ids],
            line_ending,
        )

    def make_payments_csv(n_rows: int) -> str:
        return format_csv(
            payment_header,
            [_make_raw_payment(rng, _random_payment_key(rng)) for _ in range(n_rows)],
        )

    app_stem = "application_train"
    payment_stem = "installments_payments"
    ragged_csv = (
        '\N{BYTE ORDER MARK}\n\r\nTARGET,sk_id_curr\n\n1\n"0","NA"\n \n,\n""\nna,7'
    )
    homoglyph_header_csv = 'S\N{KELVIN SIGN}_ID_CURR,"two\nlines"\n1,2,3\n'
    folders = [
        {
            f"{app_stem}.csv": make_applications_csv(range(80, 120)),
            f"{payment_stem}.csv": make_payments_csv(200),
            "note.txt": "hello",
        },
        {
            f"{app_stem}.csv.csv": make_applications_csv(range(120, 160), "\r\n"),
            f"{app_stem.upper()}.csv": "TARGET\n1",
        },
        {f"{app_stem.title()}.csv": ragged_csv},
        {
            f"{app_stem}.CSV": make_applications_csv(range(3)),
            f"{payment_stem}_old.csv": make_payments_csv(3),
        },
        {f"{app_stem}.csv": "", f"{payment_stem}.csv": "\N{BYTE ORDER MARK}\r\n\n"},
        {
            f"{app_stem}.csv": 'TARGET\n"cut off',
            f"{payment_stem}.csv": "SK_ID_CURR\n1,\n",
        },
        {
            f"{app_stem}.csv": 'TARGET\na"b"\n',
            f"{payment_stem}.csv": '"SK_ID_CURR"x\n1\n',
        },
        {
            f"{app_stem}.csv": "TARGET,target\n1,1\n",
            f"{payment_stem}.csv": "SK_ID_CURR, PAY_CHANNEL,,\n1,x\n",
        },
        {
            f"{app_stem}.csv": ",".join(application_header),
            f"{payment_stem}.csv": homoglyph_header_csv,
        },
        {
            f"{payment_stem.upper()}.csv": make_payments_csv(5),
            f"{payment_stem.title()}.csv": make_payments_csv(6),
            f"{payment_stem}.CSV.csv": "x\n",
        },
        {"note.txt": "nothing today"},
    ]
    files = [
        (f"drop {index}", name, NOON, text)
        for index, contents in enumerate(folders)
        for name, text in contents.items()
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]
