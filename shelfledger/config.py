"""Run parameters shared by every job.

Market lists are exact, trimmed codes (never substring patterns). Every job takes one
frozen :class:`JobConfig`; callers replace fields with :func:`dataclasses.replace`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Time zone of each market, keyed by lower-case country code.
MARKET_TIME_ZONES = {
    "at": "Europe/Vienna",
    "cz": "Europe/Prague",
    "dk": "Europe/Copenhagen",
    "hu": "Europe/Budapest",
    "pl": "Europe/Warsaw",
    "ro": "Europe/Bucharest",
    "gr": "Europe/Athens",
    "tr": "Europe/Istanbul",
}

# Business entity of each market.
MARKET_ENTITIES = {
    "at": "QK_AT",
    "cz": "QK_CZ",
    "dk": "QK_DK",
    "hu": "QK_HU",
    "pl": "QK_PL",
    "ro": "QK_RO",
    "gr": "QK_GR",
    "tr": "QK_TR",
}

# Purchase order return reasons accepted in every market (compared lower-cased and trimmed).
COMMON_RETURN_REASONS = (
    "return to suppliers",
    "store expired",
    "fixing order",
    "store damaged",
    "others",
)

# Cancellation reasons that count as the supplier's fault in fulfilment KPIs.
SUPPLIER_FAULT_REASONS = (
    "Supplier non fulfillment",
    "AUTO CANCELLED",
    "PO rejected on site (Quality issue)",
    "Stock not available",
)

# Term names (lower-cased, trimmed) that form the opening-fee cluster.
OPENING_FEE_TERM_NAMES = (
    "new dmart location opening fee",
    "supplier account opening fee",
    "supplier new store opening promotional support",
)


@dataclass(frozen=True)
class JobConfig:
    """Parameters of the rebate and scorecard jobs.

    ``month`` is the first day of the month being settled; ``as_of`` is the run date of the
    scorecard refresh.
    """

    month: dt.date = dt.date(2025, 12, 1)
    as_of: dt.date = dt.date(2026, 1, 15)
    look_back_days: int = 45
    time_zones: tuple = tuple(sorted(MARKET_TIME_ZONES.items()))
    entities: tuple = tuple(sorted(MARKET_ENTITIES.values()))
    # Markets that book goods on receipt rather than on order fulfilment.
    receipt_markets: tuple = ("ro", "tr")
    # Markets that settle every standard term monthly.
    accrual_markets: tuple = ("gr",)
    # Entities with no distribution allowance on store deliveries.
    allowance_exempt_entities: tuple = ("QK_PL",)
    # Markets whose stock corrections ("other" at non-store warehouses) count as returns.
    correction_markets: tuple = ("cz", "dk")
    # Markets whose tiered-rebate spend includes VAT.
    vat_inclusive_markets: tuple = ("hu",)
    # Entities where only orders made by a demand planner are compliant.
    planner_only_entities: tuple = ("QK_DK", "QK_HU")
    # Allowed (country, reason) return pairs; None means the common reasons in every market.
    allowed_returns: tuple | None = None
    # (country, division supplier id, principal supplier id) links for tiered rebates.
    principal_mapping: tuple = ()
    # Supplier ids that stand for "no real supplier" in sourcing evidence.
    placeholder_suppliers: tuple = ()
    # Warehouses that never take part in rebates.
    excluded_warehouses: tuple = ()
    supplier_fault_reasons: tuple = SUPPLIER_FAULT_REASONS
    opening_fee_names: tuple = OPENING_FEE_TERM_NAMES
    # Months of purchase evidence used by the sourcing waterfall.
    sourcing_months: int = 24
    # Upper bound on supplier hierarchy depth; deeper chains or cycles fail the job.
    max_hierarchy_depth: int = 64
    # Entities a run reads; None reads every row of the source tables. When set, every source
    # table with an ``entity`` column is filtered at the scan (exact, trimmed codes).
    market_scope: tuple | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def zone_of(self, country: str) -> str:
        return dict(self.time_zones)[country]

    def return_pairs(self) -> list[tuple[str, str]]:
        if self.allowed_returns is not None:
            return [(c.strip(), r.strip().lower()) for c, r in self.allowed_returns]
        return [(c, r) for c, _ in self.time_zones for r in COMMON_RETURN_REASONS]


DEFAULT = JobConfig()
