"""Table definitions for the rental warehouse and the hotel booking feed."""

from layerload.schema import ColumnSpec, TableSpec

ACTOR = TableSpec(
    (
        ColumnSpec("actor_id", "bigint", required=True),
        ColumnSpec("first_name", "varchar(45)", required=True),
        ColumnSpec("last_name", "varchar(45)", required=True),
        ColumnSpec("last_update", "timestamp_ntz"),
    ),
    key=("actor_id",),
)

# Column order also determines the order in which a single-column merge updates them.
PAYMENT = TableSpec(
    (
        ColumnSpec("payment_id", "bigint", required=True),
        ColumnSpec("customer_id", "smallint", required=True),
        ColumnSpec("staff_id", "smallint", required=True),
        ColumnSpec("rental_id", "bigint", required=True),
        ColumnSpec("amount", "decimal(5,2)", required=True),
        ColumnSpec("payment_date", "timestamp_ntz", required=True),
    ),
    key=("payment_id",),
)
MONTHLY_PAYMENT = PAYMENT.stored_monthly("payment_date")

LANDING_ACTOR = "landing.actor"
LANDING_PAYMENT = "landing.payment"
DIMENSION = "stage.actor"
BATCH = "stage.payment_tmp"
FACT = "stage.payment"


def build_warehouse_tables(
    monthly: bool = True, buckets: int | None = None
) -> dict[str, TableSpec]:
    """Return the five warehouse table specs, with the fact table partitioned by month by default.

    Disable ``monthly`` if the fact table is small enough to rewrite on every merge. With ``buckets``, all payment
    tables share the same bucketing, so rows are shuffled on landing and historical data is never reshuffled.
    """
    payment_spec = PAYMENT.stored_in_buckets(buckets)
    fact_spec = MONTHLY_PAYMENT.stored_in_buckets(buckets) if monthly else payment_spec
    return {
        LANDING_ACTOR: ACTOR,
        LANDING_PAYMENT: payment_spec,
        DIMENSION: ACTOR,
        BATCH: payment_spec,
        FACT: fact_spec,
    }


WAREHOUSE_TABLES = build_warehouse_tables()

# The run log of payment table extracts, and the extracted rows.
EXTRACT_RUN = TableSpec(
    (
        ColumnSpec("extract_id", "bigint", required=True),
        ColumnSpec("window_start", "timestamp_ntz", required=True),
        ColumnSpec("window_end", "timestamp_ntz", required=True),
        ColumnSpec("exported_at", "timestamp_ntz", required=True),
        ColumnSpec("loaded_at", "timestamp_ntz", required=True),
    ),
    key=("extract_id",),
)
PAYMENT_EXTRACT = TableSpec(
    (ColumnSpec("extract_id", "bigint", required=True), *PAYMENT.columns)
)

# An archive of raw CSV deliveries: one row per record, without header lines.
RAW_RECORDS = TableSpec(
    (
        ColumnSpec("record_id", "bigint", required=True),
        ColumnSpec("delivery_no", "int", required=True),
        ColumnSpec("csv_text", "string", required=True),
    ),
    key=("record_id",),
)

BOOKING = TableSpec(
    (
        ColumnSpec("client_id", "bigint"),
        ColumnSpec("booking_date", "string"),
        ColumnSpec("room_type", "string"),
        ColumnSpec("hotel_id", "bigint"),
        ColumnSpec("booking_cost", "double"),
        ColumnSpec("currency", "string"),
    )
)
CLIENT = TableSpec(
    (
        ColumnSpec("client_id", "bigint"),
        ColumnSpec("age", "bigint"),
        ColumnSpec("name", "string"),
        ColumnSpec("type", "string"),
    )
)
HOTEL = TableSpec(
    (
        ColumnSpec("hotel_id", "bigint"),
        ColumnSpec("name", "string"),
        ColumnSpec("address", "string"),
    )
)
BOOKING_RECORD = BOOKING.with_columns(
    ColumnSpec("age", "bigint"),
    ColumnSpec("client_name", "string"),
    ColumnSpec("client_type", "string"),
    ColumnSpec("hotel_name", "string"),
)

BOOKING_RECORDS = "bookings.booking_record"

# Columns expected to be non-null in every booking record. The load does not enforce this; an audit reports violations.
BOOKING_RECORD_EXPECTED_COLUMNS = ("client_id", "booking_date", "room_type", "hotel_id")

# Tables that a source directory may contain.
SOURCE_TABLES = {
    "actor": ACTOR,
    "payment": PAYMENT,
    "stage_actor": ACTOR,
    "stage_payment": PAYMENT,
    "stage_payment_tmp": PAYMENT,
    "extract_run": EXTRACT_RUN,
    "payment_extract": PAYMENT_EXTRACT,
    "actor_csv": RAW_RECORDS,
    "payment_csv": RAW_RECORDS,
    "booking": BOOKING,
    "booking_client": CLIENT,
    "hotel": HOTEL,
}
