"""Source table definitions: declared schemas, primary keys and load behaviour."""

from dataclasses import dataclass

TENANT = "tenant_code"
UPDATED_AT = "updated_at"
LANDED_AT = "landed_at"

# Sentinel ID that the source system assigns to contracts without a vehicle.
PLACEHOLDER_VEHICLE_ID = 99999999


@dataclass(frozen=True)
class TableSpec:
    """Configuration for reading and mirroring a source table.

    Attributes:
        name: Table name in both the source and the mirror.
        schema: Table schema as a DDL string.
        key: Primary key columns. Without a key, incremental loads are append-only.
        watermark: Timestamp column that drives incremental loads. Without one, every load is a full load.
        versioned: Whether the source delivers multiple versions or duplicates of a key.
        document: For charge lines, the ID column of the document that a correction reissues.
        parent: Parent table that rows reference by foreign key.
        skewed: ID columns that may have hot keys. Loads maintain a summary of each.
        coded: Code column whose delivered values are all tracked, including those of superseded versions.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    watermark: str | None = None
    versioned: bool = False
    document: str | None = None
    parent: "TableSpec | None" = None
    skewed: tuple[str, ...] = ()
    coded: str | None = None


RESERVATIONS = TableSpec(
    "reservations",
    """reservation_id bigint, tenant_code int, customer_id bigint, branch_id bigint, return_branch_id bigint,
    booked_at timestamp_ntz, vehicle_class string, rate_plan string, campaign string, prepaid int,
    handover_date date, return_date date, status string, outcome string, cancelled int, no_show int,
    prepaid_local_text string, cancelled_at_text string, updated_at timestamp_ntz, landed_at timestamp_ntz""",
    key=("reservation_id",),
    watermark=UPDATED_AT,
    versioned=True,
    coded="vehicle_class",
)
RENTALS = TableSpec(
    "rentals",
    """contract_id bigint, tenant_code int, reservation_id bigint, vehicle_id bigint, customer_id bigint,
    agency_id bigint, advisor_id bigint, branch_id bigint, return_branch_id bigint,
    handover_date date, return_date date, handover_at timestamp_ntz, return_at timestamp_ntz, rental_days int,
    vehicle_class string, status string, agency_type string, main_payment string, secondary_payment string,
    channels array<struct<level0 string, level1 string, level2 string>>, currency string,
    net decimal(18,2), net_main decimal(18,2), discount decimal(18,2), discount_main decimal(18,2),
    discount_secondary decimal(18,2), vat decimal(18,2), net_local decimal(18,2), main_local decimal(18,2),
    secondary_local decimal(18,2), discount_local decimal(18,2), vat_pct decimal(5,2), fx_rate decimal(13,5),
    updated_at timestamp_ntz, landed_at timestamp_ntz""",
    key=("contract_id",),
    watermark=UPDATED_AT,
    versioned=True,
    parent=RESERVATIONS,
    skewed=("customer_id", "agency_id"),
    coded="vehicle_class",
)
RENTAL_CHARGES = TableSpec(
    "rental_charges",
    """contract_id bigint, revision int, bucket string, line_pos int, serial_no bigint, tenant_code int,
    charge_code string, quantity int, currency string, unit_amount decimal(18,2), amount decimal(18,2),
    amount_local decimal(20,5), updated_at timestamp_ntz, landed_at timestamp_ntz""",
    key=("contract_id", "revision", "bucket", "line_pos", "serial_no"),
    watermark=UPDATED_AT,
    versioned=True,
    document="contract_id",
    parent=RENTALS,
    skewed=("contract_id",),
)
RESERVATION_CHARGES = TableSpec(
    "reservation_charges",
    """reservation_id bigint, revision int, bucket string, line_pos int, tenant_code int,
    charge_code string, quantity int, currency string, unit_amount decimal(18,2), amount decimal(18,2),
    amount_local decimal(20,5), updated_at timestamp_ntz, landed_at timestamp_ntz""",
    key=("reservation_id", "revision", "bucket", "line_pos"),
    watermark=UPDATED_AT,
    versioned=True,
    document="reservation_id",
    parent=RESERVATIONS,
    skewed=("reservation_id",),
)
VEHICLES = TableSpec(
    "vehicles",
    """vehicle_id bigint, plate string, vehicle_class string, category string, brand string,
    model_name string, in_date date, out_date date, in_fleet boolean, branch_id bigint, fleet_class string,
    on_rent int, ready int, remark string""",
    key=("vehicle_id",),
)
BRANCHES = TableSpec(
    "branches",
    "branch_id bigint, tenant_code int, branch_name string, city string, branch_kind string",
    key=("branch_id",),
)
PARTIES = TableSpec(
    "parties",
    "party_id bigint, party_kind string, party_name string, parent_name string, country string",
    key=("party_id",),
)
RATE_PLANS = TableSpec(
    "rate_plans",
    """rate_plan string, valid_from timestamp_ntz, next_from timestamp_ntz, plan_kind string,
    plan_name string, refers_to string""",
    key=("rate_plan", "valid_from"),
    watermark="valid_from",
)
FX_FEED = TableSpec("fx_feed", "record_no bigint, body string", key=("record_no",))
INVOICES = TableSpec(
    "invoices",
    """invoice_id bigint, contract_id bigint, branch_id bigint, issue_date date, invoice_no string,
    total decimal(14,2), prepaid_amount decimal(14,2), counter_amount decimal(14,2), finalized boolean,
    finalized_at timestamp_ntz, reviewed boolean, note string, captured_by string,
    captured_at timestamp_ntz""",
    key=("invoice_id",),
)
FORM_POSTS = TableSpec(
    "form_posts",
    """post_id bigint, posted_at timestamp_ntz, posted_by string, form_action string, branch_id bigint,
    invoice_id bigint, contract_text string, invoice_no string, prepaid_amount decimal(14,2),
    counter_amount decimal(14,2), vehicle_id bigint, from_day date, to_day date, manual_status string,
    note string""",
    key=("post_id",),
)
OPS_LOGS = TableSpec(
    "ops_logs",
    """entry_id bigint, log_kind string, entry_date date, branch_id bigint, to_branch_id bigint,
    vehicle_id bigint, contract_id bigint, staff_id bigint, topic string, severity string, status string,
    cost_local decimal(14,2), distance_km int, duration_hours decimal(8,2), breached int, age_days int,
    checks array<int>, score int, note string""",
    key=("entry_id",),
)

# EXTRACTS deliver every version of a row. UPSTREAM lists all tables owned by the upstream warehouse.
EXTRACTS = (RENTALS, RENTAL_CHARGES, RESERVATIONS, RESERVATION_CHARGES)
UPSTREAM = (*EXTRACTS, VEHICLES, BRANCHES, PARTIES, RATE_PLANS)
ALL_TABLES = (*UPSTREAM, FX_FEED, INVOICES, FORM_POSTS, OPS_LOGS)
