"""Generate a small, seeded dataset of edge cases that still satisfies the table constraints.

All data is synthetic, including the deliberately corrupted text. Ids are drawn from small ranges to
produce collisions, ties and overlaps, and nullable columns often contain nulls. Foreign keys are skewed:
contracts, reservations, vehicles and invoices each have one hot key that gets a third of the references.
"""

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from forecourt.sources import catalog

TODAY = date(2026, 8, 15)
BRANCHES = [5101, 5101, 5102, 5103, 5104, 5105, 5999]
CLASSES = [
    "EDMR",
    "EDMR",
    "CFAR",
    "CFAR",
    "SDAR",
    "RFAR",
    "GFBD",
    "cfar",
    "ıdar",
    "EDMR ",
    "Q9Z?",
    "1234",
    "SUV",
    "",
]
CODES = [
    "T",
    "T",
    "T",
    "Y",
    "BF",
    "BF",
    "LD",
    "AD",
    "UP",
    "OT",
    "BS",
    "FI",
    "RL",
    "ZZ",
    "bf",
    "LD ",
    "",
]
TEXTS = [
    "plain",
    "",
    "  ",
    " padded ",
    'say "hi", \\ ok',
    "two\nlines",
    "cr\r\nlf\r",
    "\tñ😀\u00a0",
    "#1",
    "null",
]
STATUSES = (
    "ABIERTA RESUELTA ESCALADA ESCALADO CERRADO RESUELTO SUBSANADO COMPLETADO APROBADO CANCELADO cerrado"
).split()
STAGED_AMOUNTS = [
    "",
    "NaT",
    "nat",
    "12",
    "-0.5",
    "1.234",
    " 1",
    "1\n",
    "1e3",
    "٣",
    ".5",
    "9" * 16 + ".99",
    "9" * 17,
]
STAGED_TIMES = [
    "",
    "NaT",
    "2025-03-09 02:30:00",
    "2024-02-29 23:59:59",
    "2025-02-30 10:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01T10:00:00",
    "2025-1-1 1:00:00",
    "2025-01-01 10:00:00\n",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    generator = _TableGenerator(random.Random(seed))
    return {spec.name: getattr(generator, spec.name)() for spec in catalog.ALL_TABLES}


class _TableGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        self.between = rng.randint

    def crowded(self, hot_key: int, max_offset: int) -> int:
        return (
            hot_key
            if self.chance.random() < 1 / 3
            else hot_key + self.between(0, max_offset)
        )

    def day(self) -> date:
        base_date = self.pick(
            [
                TODAY,
                TODAY,
                TODAY,
                TODAY - timedelta(365),
                date(2025, 1, 1),
                date(2020, 1, 1),
            ]
        )
        return base_date + timedelta(self.between(-25, 15))

    def later(self, day: date) -> date:
        return self.pick(
            [day + timedelta(self.between(-2, 12))] * 8
            + [day + timedelta(400), date(2099, 12, 31)]
        )

    def time(self, day: date | None = None) -> datetime:
        midnight = datetime.combine(day or self.day(), datetime.min.time())
        return midnight + timedelta(
            hours=self.pick([0, 0, 4, 5, 13]), microseconds=self.pick([0, 0, 0, 1])
        )

    def amount(self, scale: int = 2) -> Decimal:
        cents = self.pick(
            [
                0,
                1,
                50,
                250,
                10000,
                10000,
                -150,
                self.between(1, 10**6),
                self.between(1, 10**6),
            ]
        )
        return Decimal(cents * 10 ** (scale - 2) + self.pick([0, 0, 0, 1])).scaleb(
            -scale
        )

    def rows(
        self,
        count: int,
        non_null_columns: Sequence[str],
        make_row: Callable[[int], dict],
    ) -> list[dict]:
        return [
            {
                name: (
                    None
                    if name not in non_null_columns and self.chance.random() < 0.07
                    else value
                )
                for name, value in row.items()
            }
            for row in map(make_row, range(count))
        ]

    def with_repeats(self, rows: list[dict], key_columns: Sequence[str]) -> list[dict]:
        """Make rows that share a key identical, append extra duplicates, and shuffle."""
        first_row_by_key = {}
        rows = [
            first_row_by_key.setdefault(tuple(row[name] for name in key_columns), row)
            for row in rows
        ]
        rows += [rows[0]] * 20 + self.chance.sample(rows, len(rows) // 10)
        self.chance.shuffle(rows)
        return rows

    def extract(
        self, spec: catalog.TableSpec, count: int, make_row: Callable[[], dict]
    ) -> list[dict]:
        def make_versioned_row(_: int) -> dict:
            updated_at = self.time()
            landed_at = updated_at + timedelta(days=self.pick([0, 0, 0, 1, 45]))
            return make_row() | {
                "tenant_code": self.pick([71, 71, 71, 71, 84]),
                "updated_at": updated_at,
                "landed_at": landed_at,
            }

        non_null_columns = [
            spec.key[0],
            "revision",
            "serial_no",
            "updated_at",
            "landed_at",
        ]
        return self.with_repeats(
            self.rows(count, non_null_columns, make_versioned_row),
            [*spec.key, "updated_at"],
        )

    def stay(self) -> dict:
        handover_date = self.day()
        return {
            "branch_id": self.pick(BRANCHES),
            "return_branch_id": self.pick(BRANCHES),
            "handover_date": handover_date,
            "return_date": self.later(handover_date),
            "vehicle_class": self.pick(CLASSES),
            "customer_id": self.between(-1, 9),
        }

    def line(self) -> dict:
        return {
            "revision": self.pick([0, 1, 1, 1, 1, 1, 1]),
            "bucket": self.pick(["M", "M", "M", "S", "S", "m", ""]),
            "line_pos": self.pick([1, 2, 3, 4, -1, 700]),
            "charge_code": self.pick(CODES),
            "quantity": self.between(-1, 5),
            "currency": self.pick(["USD"] * 30 + ["COP", "COP", "EUR", "usd"]),
            "unit_amount": self.amount(),
            "amount": self.amount(),
            "amount_local": self.amount(5),
        }

    def rentals(self) -> list[dict]:
        amount_columns = (
            "net net_main discount discount_main discount_secondary vat".split()
        )
        amount_columns += "net_local main_local secondary_local discount_local".split()

        def make_channel() -> dict | None:
            levels = {
                f"level{level}": self.pick(["WEB", "WEB", "BRK", "web", "", None])
                for level in range(3)
            }
            return self.pick([levels] * 9 + [None])

        def make_row() -> dict:
            booking_fields = self.stay()
            return {
                **booking_fields,
                **{name: self.amount() for name in amount_columns},
                "contract_id": 1700 + self.between(0, 150),
                "reservation_id": self.pick([0, -1, *[self.crowded(1, 90)] * 6]),
                "vehicle_id": self.pick(
                    [catalog.PLACEHOLDER_VEHICLE_ID, *[self.crowded(0, 42)] * 9]
                ),
                "agency_id": self.between(0, 9),
                "advisor_id": self.pick([self.between(0, 9), 7000001]),
                "handover_at": self.time(booking_fields["handover_date"]),
                "return_at": self.time(booking_fields["return_date"]),
                "rental_days": self.pick([0, 1, 3, 7, 8, 200, -2]),
                "status": self.pick(["Invoiced", "Open"]),
                "agency_type": self.pick(["Wholesaler", "wholesaler", "Corporate"]),
                "main_payment": self.pick(TEXTS),
                "secondary_payment": self.pick(TEXTS),
                "channels": [make_channel() for _ in range(self.pick([0, 1, 1, 1, 2]))],
                "currency": self.pick(["USD"] * 8 + ["COP", "usd"]),
                "vat_pct": self.pick([Decimal(19), Decimal(0), Decimal("16.25")]),
                "fx_rate": self.pick([Decimal(1), Decimal("4100.12345"), Decimal(50)]),
            }

        return self.extract(catalog.RENTALS, 400, make_row)

    def rental_charges(self) -> list[dict]:
        def make_row() -> dict:
            return self.line() | {
                "contract_id": self.crowded(1700, 160),
                "serial_no": self.pick([0, 0, 1, 99, 2**40]),
            }

        return self.extract(catalog.RENTAL_CHARGES, 1200, make_row)

    def reservations(self) -> list[dict]:
        def make_row() -> dict:
            return self.stay() | {
                "reservation_id": self.between(-1, 900),
                "booked_at": self.time(),
                "rate_plan": f"P{self.between(0, 45)}",
                "campaign": self.pick(TEXTS),
                "status": self.pick(
                    ["Processed", "Processed", "Cancelled", "Open", "Offer", "OPEN"]
                ),
                "outcome": self.pick(
                    "served served customer_cancel operator_cancel no_show open Served".split()
                ),
                "prepaid_local_text": self.pick(STAGED_AMOUNTS),
                "cancelled_at_text": self.pick(STAGED_TIMES),
                **{
                    flag: self.pick([0, 0, 0, 1, 2])
                    for flag in ("prepaid", "cancelled", "no_show")
                },
            }

        return self.extract(catalog.RESERVATIONS, 1500, make_row)

    def reservation_charges(self) -> list[dict]:
        def make_row() -> dict:
            return self.line() | {
                "reservation_id": self.pick([0, -1, *[self.crowded(1, 100)] * 20])
            }

        return self.extract(catalog.RESERVATION_CHARGES, 700, make_row)

    def vehicles(self) -> list[dict]:
        def make_row(index: int) -> dict:
            in_date = self.pick(
                [self.day(), self.day(), date(2015, 3, 31), date(1899, 12, 31)]
            )
            return {
                "vehicle_id": catalog.PLACEHOLDER_VEHICLE_ID if index == 39 else index,
                "plate": self.pick(
                    [f"AB{index}", f"AB{index}", "SHARED", self.pick(TEXTS)]
                ),
                "vehicle_class": self.pick(CLASSES),
                "fleet_class": self.pick(CLASSES[:7]),
                "category": self.pick(["Compact", "compact", "SUV"]),
                "brand": self.pick(["Brix", "Bríx", "", " "]),
                "model_name": self.pick(["One", "Two ", ""]),
                "in_date": in_date,
                "out_date": self.pick(
                    [self.later(in_date), date(1899, 12, 31), date(9999, 12, 31), None]
                ),
                "in_fleet": self.chance.random() < 0.85,
                "branch_id": self.pick(BRANCHES),
                "on_rent": self.pick([0, 1, 2]),
                "ready": self.pick([0, 1]),
                "remark": self.pick(TEXTS),
            }

        return self.rows(40, ["vehicle_id", "in_fleet"], make_row)

    def branches(self) -> list[dict]:
        names = ['Port, gate "B"', "", None, " Hill\nside ", "Ñuble", "Idle"]
        kinds = ["Airport", "Airport", "airport", "Downtown", None, "Airport"]
        return [
            {
                "branch_id": 5101 + index,
                "tenant_code": 71 + index // 4,
                "branch_name": name,
                "branch_kind": kind,
            }
            | {"city": self.pick(TEXTS)}
            for index, (name, kind) in enumerate(zip(names, kinds))
        ]

    def parties(self) -> list[dict]:
        def make_row(index: int) -> dict:
            kind = self.pick(["partner", "partner", "agency", "advisor"])
            return {
                "party_id": index - 1,
                "party_kind": kind,
                "party_name": TEXTS[index],
            }

        return self.rows(10, ["party_id", "party_kind"], make_row)

    def rate_plans(self) -> list[dict]:
        def make_row(index: int) -> dict:
            plan_id = index // 3
            valid_from = self.time() - timedelta(
                days=400 * (index % 3), seconds=index % 3
            )
            parent_id = plan_id - 1 if plan_id < 25 else self.between(24, 42)
            return {
                "rate_plan": f"P{plan_id}",
                "valid_from": valid_from,
                "next_from": valid_from + timedelta(self.pick([-1, 5, 900])),
                "plan_kind": self.pick(TEXTS),
                "refers_to": f"P{parent_id}",
            }

        return self.rows(120, ["rate_plan", "valid_from"], make_row)

    def fx_feed(self) -> list[dict]:
        def make_row(index: int) -> dict:
            start_date = self.day()
            valid_rate = f"{self.between(3000, 5000)}.{self.pick(['5', '25', '1234'])}"
            record = {
                "valor": self.pick(
                    [valid_rate] * 9
                    + [float(valid_rate), 4000, "1.23456", "-1", "4,1", " 4", "", None]
                ),
                "vigenciadesde": self.pick(
                    [f"{start_date}T00:00:00.000"] * 9
                    + [str(start_date), "2025-02-30", "soon"]
                ),
                "vigenciahasta": f"{start_date + timedelta(self.pick([0, 0, 2, 6, -1]))}T00:00:00.000",
                **self.pick(
                    [{}, {"unidad": "COP"}, {"unidad": None}, {"unidad": "USD"}]
                ),
            }
            text = json.dumps(record, indent=self.pick([None, 1]))
            body = self.pick(
                [text] * 12
                + [text[:-1], text + " x", f"[{text}]", text.replace('"', "'"), "", "7"]
            )
            return {"record_no": index, "body": body}

        return self.rows(120, ["record_no"], make_row)

    def invoices(self) -> list[dict]:
        def make_row(index: int) -> dict:
            return {
                "invoice_id": index,
                "contract_id": self.crowded(1700, 170),
                "branch_id": self.pick(BRANCHES),
                "issue_date": self.day(),
                "invoice_no": self.pick(TEXTS),
                "finalized": self.pick([True, False]),
                "finalized_at": self.time(),
                "reviewed": self.pick([True, False]),
                "captured_at": self.time(),
                **{
                    name: self.amount()
                    for name in ("total", "prepaid_amount", "counter_amount")
                },
            }

        return self.rows(
            120,
            [
                "invoice_id",
                "issue_date",
                "total",
                "prepaid_amount",
                "finalized",
                "captured_at",
            ],
            make_row,
        )

    def form_posts(self) -> list[dict]:
        actions = "create create edit edit finalize reopen review unreview set_status set_status clear_status".split()

        def make_row(index: int) -> dict:
            contract_id = str(self.between(1840, 1900))
            start_date = TODAY + timedelta(self.between(-50, 20))
            return {
                "post_id": index,
                "posted_at": self.time(),
                "posted_by": self.pick(TEXTS),
                "form_action": self.pick(actions * 8 + ["delete", "print", "Create"]),
                "branch_id": self.pick(BRANCHES),
                "invoice_id": self.crowded(90, 35),
                "contract_text": self.pick(
                    [contract_id] * 6
                    + [f" 00{contract_id} ", f"{contract_id}\n", "1" * 19, "+1", ""]
                ),
                "invoice_no": self.pick(TEXTS),
                "prepaid_amount": self.pick(
                    [self.amount()] * 9 + [Decimal("999999999999.99")]
                ),
                "counter_amount": self.amount(),
                "vehicle_id": self.crowded(30, 12),
                "from_day": start_date,
                "to_day": start_date + timedelta(self.between(-1, 9)),
                "manual_status": self.pick(
                    "PYP PYP_EXENTO TALLER TRANSITO LAVADO BLOQUEADO taller".split()
                ),
                "note": self.pick(TEXTS),
            }

        return self.with_repeats(
            self.rows(600, ["post_id", "posted_at", "form_action"], make_row),
            ["post_id"],
        )

    def ops_logs(self) -> list[dict]:
        def make_row(index: int) -> dict:
            return {
                "entry_id": index,
                "log_kind": self.pick(
                    "issue incident checklist transfer ticket missing_document Issue".split()
                ),
                "entry_date": self.day(),
                "branch_id": self.pick(BRANCHES),
                "to_branch_id": self.pick(BRANCHES),
                "vehicle_id": self.crowded(0, 42),
                "staff_id": self.between(0, 9),
                "topic": self.pick(TEXTS),
                "severity": self.pick(["BAJA", "ALTA", "CRITICA", "URGENTE", "alta"]),
                "status": self.pick([*STATUSES, ""]),
                "cost_local": self.amount(),
                "distance_km": self.between(0, 900),
                "duration_hours": self.amount(),
                "breached": self.pick([0, 1, 2]),
                "age_days": self.pick([-1, 1, 2, 3, 4, 7, 8, 14, 15, 30, 31]),
                "checks": [
                    self.pick([1, 1, 0, None])
                    for _ in range(self.pick([7, 7, 0, 3, 9]))
                ],
                "score": self.between(0, 8),
                "note": self.pick(TEXTS),
            }

        return self.rows(400, ["entry_id", "log_kind", "entry_date"], make_row)
