"""Generate small random tables of edge-case values. All names, numbers and text are synthetic.

Values are sampled from short lists to produce duplicate keys, tied timestamps and one hot key
per key type. Only the source systems' guarantees hold: IDs are unique, or rows that share an ID
are exact duplicates.
"""

from __future__ import annotations

from datetime import datetime
from random import Random

EDGE_CASE_LEAD_IDS = [
    "",
    " L1",
    "L1,L2",
    "l2",
    "L%",
    "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
]
LEAD_IDS = [f"L{number}" for number in range(1, 70)] + EDGE_CASE_LEAD_IDS
ACCOUNTS = ["", *(f"A{number}" for number in range(12))]
CUSTOMERS = [0, 1, 1, 1, 2, 3, 4, 5, 6]
PRODUCTS = ["product_a"] * 6 + [
    "product_b",
    "product_b",
    "product_c",
    "product_d",
    "Product_A",
]
LEAD_DAYS = [
    "2025-07-31",
    "2025-08-01",
    "2025-11-02",
    "2026-01-31",
    "2026-03-01",
    "2026-03-08",
]
LEAD_DAYS += [f"2026-02-{day:02d}" for day in (1, 2, 5, 6, 8, 26)] * 2
TASK_DAYS = [
    "2026-01-03",
    "2026-01-04",
    "2026-01-25",
    "2026-02-01",
    "2026-02-26",
    "2026-02-27",
]
TIMES = [
    "00:00",
    "02:30",
    "08:30",
    "09:00",
    "10:00",
    "13:29:59.999999",
    "13:30",
    "18:00",
    "23:59:59",
]
PRICES = ["0", "0", "10.00", "25.55", "99.99", "400.01", "-30.00"]
PERSON_IDS = [
    "1",
    '"2"',
    "3.0",
    "4",
    "5",
    "99",
    "null",
    "2.5",
    '"x"',
    "5000000007.0",
    "true",
]
ISO_TIMESTAMP_STRINGS = [
    "2025-01-31T08:00:00",
    "2025-03-09 02:30:00.25",
    "2025-01-31T23:00:00+02:00",
    "2025-01-31T08:00:00.123456Z",
    "2025-02-30T08:00:00",
    "2025-01-31T24:00:00",
    "2025-01-31",
    " 2025-01-31T08:00:00",
    "",
]
MARKUP = [
    "",
    "a &lt; b &gt; c",
    "<p>Hi &amp;\nbye</p>",
    "<a\nhref>x",
    "1 < 2",
    "🔧<b>" * 4000,
]


class EdgeCaseRowGenerator:
    """Generate rows for every source table from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        names = [
            ("Ann", "Lee"),
            ("Bo", "Kim"),
            ("Ann", "Lee"),
            ("Cy", None),
            ("", ""),
            ("Ю" * 1200, "Ж"),
        ]
        return {
            "leads": [self.lead(lead_id) for lead_id in LEAD_IDS],
            "interactions": self.with_copies(
                [self.interaction(interaction_id) for interaction_id in range(600)]
            ),
            "customers": [self.account(account_id) for account_id in ACCOUNTS[:-2]],
            "opportunities": self.with_copies([self.opportunity() for _ in range(200)]),
            "campaign_costs": [
                self.cost(campaign_id, month)
                for campaign_id in range(3)
                for month in (1, 2)
            ],
            "sales_ledger": [self.sale() for _ in range(30)],
            "invoices": [self.invoice(invoice_id) for invoice_id in range(30)],
            "billing_lines": self.with_copies([self.line() for _ in range(1000)]),
            "projects": [self.project(project_id) for project_id in range(25)],
            "tasks": self.with_copies(
                [task for task_id in range(60) for task in self.versions(task_id)]
            ),
            "people": [
                {"id": person_id, "first_name": first_name, "last_name": last_name}
                for person_id, (first_name, last_name) in zip(
                    [1, 2, 3, 4, 5, 5000000007], names, strict=True
                )
            ],
            "categories": [
                {"id": 1, "category_name": "é" * 1100},
                {"id": 2},
                {"id": 3, "category_name": ""},
            ],
        }

    def pick(self, values, null_probability: float = 0.06):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(list(values))
        )

    def draw(self, **choices) -> dict:
        return {column: self.pick(values) for column, values in choices.items()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def lead(self, lead_id: str) -> dict:
        timestamps = _build_timestamps(LEAD_DAYS)
        return {"leadid": lead_id} | self.draw(
            product=PRODUCTS,
            accountid=ACCOUNTS,
            customer_id=CUSTOMERS,
            assign_to=["ann", "bo", "cy", "unassigned", "Unassigned"],
            company_name=[
                "Café Nord",
                " café nord ",
                "Cafe Nord",
                "Café Norrd",
                "Caf🔧 Nord",
                "Café Nor",
                "Tiny",
            ],
            first_name=["Ann", "Bo", "", " Cy", "Ünal", "Di", "Ed", "ConTESTa"],
            last_name=["Lee", "Kim", ""],
            phone_mobile=[
                "0000-000001",
                "+999 (000) 000-0001",
                "0000000002",
                "123",
                "٠١٢٣٤٥٦٧٨٩",
            ],
            date_entered=timestamps,
            date_converted=timestamps,
            status_changed=timestamps,
            status=[
                "New",
                "New",
                "Converted",
                "Converted",
                "converted",
                "In Process",
                "Invalid_test",
            ],
            leadlifetime=[-1, 0, 1, 1, 2, 4, 5, 30],
            lead_source=["Internet Site", "Other", "Other", "", "Blank"],
            campaignnum=range(8),
            media=["", "search", "NoMedia"],
            country=["0", "", "None", "Norvalde"],
        )

    def id_list(self) -> str:
        ids = [
            self.pick([*LEAD_IDS, *["L1"] * 15, "unknown"], 0)
            for _ in range(self.pick([1, 1, 2, 3], 0))
        ]
        separator = self.pick([",", ",", ",", ",", ", ", ";"], 0)
        return separator.join(ids) + self.pick(["", "", "", ","], 0)

    def interaction(self, interaction_id: int) -> dict:
        required_fields = {
            "interaction_id": interaction_id,
            "loaded_at": self.pick(_build_timestamps(LEAD_DAYS), 0),
        }
        return required_fields | self.draw(
            customer_ids=["L3,L4,L5", self.id_list(), self.id_list()],
            interaction=[
                "call",
                "call",
                "call",
                "omni_channel",
                "email",
                "sms",
                "Call",
            ],
            interaction_at=_build_timestamps(LEAD_DAYS),
            duration=[-5, 0, 30, 2_000_000_000],
            direction=["inbound", "outbound"],
            status=["answered", "not_answered", "not_answered", "busy"],
            phone_number=["0000000001", "+9990000000001", "000-000-0002", "911"],
            admin_user_name=["ann", "bo", ""],
            department=["Sales", "sales", ""],
            products=[f"lead - {product}" for product in PRODUCTS],
        )

    def account(self, account_id: str) -> dict:
        return {"accountid": account_id} | self.draw(
            customer_id=CUSTOMERS[:-2],
            estimated_profit=PRICES,
            account_group=["", "Basic", "basic", "Étoile"],
            groupcategory=["Home", "", None],
            is_temporary=[0, 0, 1, 2],
        )

    def opportunity(self) -> dict:
        return self.draw(
            leadid=[*LEAD_IDS, *["L2"] * 30, "unknown"],
            opportunity_mid_status=[
                "SetupEnded",
                "Support_Sale",
                "Failed",
                "failed",
                "Quoted",
            ],
            is_deleted=[False, False, False, True],
            product_type_c=["features", "features", "features", "hardware"],
            product_amount=[0, 1, 3],
            product_price=PRICES,
        )

    def cost(self, campaign_id: int, month: int) -> dict:
        key_fields = {"campaignid": campaign_id, "cost_year": 2026, "cost_month": month}
        return key_fields | self.draw(
            cost_per_lead_usd=PRICES, cost_per_lead_ils=PRICES
        )

    def sale(self) -> dict:
        return {"ledger": self.pick(["cloud", "sim", "general"], 0)} | self.draw(
            customer_id=CUSTOMERS,
            sales_group=["", "Voice", "voice", None],
            saley_n=["Yes", "Yes", "yes", "No"],
            createdbydepartment=["Support", "SUPPORT  ", " Support", "Sales"],
        )

    def invoice(self, invoice_id: int) -> dict:
        header = self.draw(
            invoice_num=[1, 3, 4, 4, 4, 5],
            customer_id=CUSTOMERS,
            is_deleted=[False] * 9 + [True],
        )
        return {"invoice_id": invoice_id} | header

    def line(self) -> dict:
        days = [f"2025-{month:02d}-15" for month in (5, 6, 7, 8, 9, 11, 12)]
        days += [
            "2024-11-30",
            "2025-02-25",
            "2025-02-26",
            "2026-01-31",
            "2026-02-01",
            "2026-07-01",
        ]
        long_tail_domain = f"small{int(self.random.expovariate(1 / 15))}.example"
        return {
            "loaded_at": self.pick(_build_timestamps(LEAD_DAYS[:4]), 0)
        } | self.draw(
            invoice_id=range(3, 32),
            invoice_date=days,
            domain_name=[
                "a.example",
                " A.example ",
                "b.example",
                "",
                *[long_tail_domain] * 4,
            ],
            customer_id=["1", " 1 ", "+1", "01", "1", "1", "1.0", "n/a", "9" * 30],
            customer_name=["Acme", "ACME ", "acme", "Acme", "Acme", " Acme"],
            feature_name=["line", "line", "mail", "menu", "Menu", "credit"],
            feature_total_price=PRICES,
            customerinvoicestatus=["REGULAR"] * 16
            + ["FINAL BILL", "Final Bill ", " FINAL BILL"],
            customer_type=["pbx"] * 6 + ["product_type_b", "pbx ", "productXtypeXb"],
            is_deleted=[False] * 12 + [True],
        )

    def id_object(self) -> str:
        return self.pick(
            [f'{{"id": {person_id}}}' for person_id in PERSON_IDS]
            + ["{}", "null", '{"id": 1', ""],
            0,
        )

    def team(self) -> str:
        members = ", ".join(self.random.choices(PERSON_IDS, k=self.random.randrange(5)))
        return self.pick(
            [f"[{members}]"] * 8 + ["{}", "null", "7", "[1, 2", '[[1], {"id": 2}]'], 0
        )

    def project(self, project_id: int) -> dict:
        return {"id": project_id} | self.draw(
            title=["Plain", "", "🔧" * 1001],
            description=MARKUP,
            created_at=ISO_TIMESTAMP_STRINGS,
            updated_at=ISO_TIMESTAMP_STRINGS,
            start_date=TASK_DAYS,
            end_date=TASK_DAYS,
            category=[self.id_object()],
            creator=[self.id_object()],
            manager=[self.id_object()],
            assigned=[self.team()],
        )

    def versions(self, task_id: int) -> list[dict]:
        timestamps = _build_timestamps(TASK_DAYS)
        version_timestamps = {
            (self.pick(timestamps[:30], 0), self.pick(_build_timestamps(LEAD_DAYS), 0))
            for _ in range(60 if task_id == 0 else 2)
        }
        labels = [
            f'{{"name": "{name}"}}'
            for name in ("Backlog", "Doing", "Done", "done", "", 'a \\"b\\"')
        ]
        labels += ["{}", "null", "{broken"]
        return [
            {"id": task_id, "updated_at": updated_at, "loaded_at": loaded_at}
            | self.draw(
                title=["Fix the switch", "", 'Say "hi"\r\n', "Draft the poster"],
                description=MARKUP,
                project=[self.id_object()],
                task_list=labels,
                stage=labels,
                creator=[self.id_object()],
                assigned=[self.team()],
                percent_progress=[0, 50, 140],
                parent_id=[task_id - 1] * 6 + [0, 0, task_id, task_id + 1, 999, None],
                created_at=timestamps,
                completed=[True, True, False],
                completed_at=timestamps,
                completed_by=[1, 1, 4, 99],
                estimated_mins=["0", "29.50", "-0.50", None],
                estimated_hours=["0", "2.50", "1.49", None],
            )
            for updated_at, loaded_at in sorted(version_timestamps)
        ]


def _build_timestamps(days: list[str]) -> list[datetime]:
    return [datetime.fromisoformat(f"{day} {time}") for day in days for time in TIMES]
