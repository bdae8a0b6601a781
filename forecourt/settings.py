"""Business parameters. Jobs take them as arguments and never derive a business date from the system clock."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from forecourt.functions.dates import Period


@dataclass(frozen=True)
class Settings:
    """Parameters that a franchise can configure without changing job code.

    Attributes:
        today: The business date, used as the end date of open rentals and lookback periods.
        tenant_code: The franchise that mirror tables are filtered to; None keeps all tenants.
        calendar: Date range of the calendar, which also bounds every open-ended range that is counted by day.
        lookback_days: Lookback window, in days, for a table's initial incremental load.
        rates_from: First date for which official exchange rates are loaded.
        invoicing_from: First handover date for which a branch must issue an invoice.
        utc_offset_hours: Local time minus UTC. The business does not observe daylight saving time.
        vat_pct: The standard VAT rate, used when a contract does not specify one.
        match_tolerance: Maximum difference, in pesos, at which an invoice still matches its contract.
        severe_difference: Difference, in pesos, above which an invoice mismatch is classified as severe.
        monthly_target: Monthly sales target per branch, in 24-hour rental blocks.
        document_age_limit: Number of days after which a missing document is escalated.
        crowded_above: Skew threshold, in rows, above which a charge document is split across tasks. Does not affect results.
    """

    today: date = date(2026, 8, 15)
    tenant_code: int | None = 71
    calendar: Period = Period(date(2020, 1, 1), date(2030, 12, 31))
    lookback_days: int = 365
    rates_from: date = date(2024, 1, 1)
    invoicing_from: date = date(2026, 6, 1)
    utc_offset_hours: int = -5
    vat_pct: Decimal = Decimal(19)
    match_tolerance: int = 500
    severe_difference: int = 5000
    monthly_target: int = 500
    document_age_limit: int = 7
    crowded_above: int = 20_000


DEFAULT_SETTINGS = Settings()
