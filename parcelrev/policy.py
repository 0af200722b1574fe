"""Business constants of the revenue job, gathered in one frozen policy object.

Every operator takes a ``policy`` keyword that defaults to :data:`DEFAULT_POLICY`,
so a team can price a what-if scenario (another fee, another weight cap) without
touching the operators themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class RevenuePolicy:
    # Carriers: the own network and the third-party handover.
    own_carrier: str = "FSD"
    third_party_carrier: str = "3PL"

    # Tracking ids must be longer than this and not the placeholder below.
    min_tracking_id_length: int = 5
    unassigned_tracking_id: str = "not_assigned"

    # Billable weight in grams: defaults for unprofiled parcels, cap and its replacement.
    default_prefix: str = "FMP"
    default_weight_prefixed: float = 850.0
    default_weight_other: float = 1400.0
    weight_cap: float = 15000.0
    weight_over_cap: float = 10000.0
    slab_grams: int = 500

    # Transit time: below this many days counts as express; the open band's upper bound.
    express_sla_below: int = 4
    open_sla_max: int = 20000
    negative_sla_days: int = 3

    # Selling-price bands, highest first: (exclusive lower bound, label).
    value_bands: tuple = (
        (20000, "ASP>20K"),
        (15000, "ASP_15K_to_20K"),
        (10000, "ASP_10K_to_15K"),
        (5000, "ASP_5K_to_10K"),
    )
    lowest_value_band: str = "ASP<5K"
    cod_fee_value_limit: int = 20000

    # Metro cities and remote states that decide the pricing zone.
    metro_cities: tuple = (
        "AHMEDABAD", "BANGALORE", "CHENNAI", "HYDERABAD",
        "KOLKATA", "MUMBAI", "NEW DELHI", "PUNE",
    )
    remote_states: tuple = (
        "ARUNACHAL PRADESH", "ASSAM", "JAMMU AND KASHMIR", "MANIPUR", "MEGHALAYA",
        "MIZORAM", "NAGALAND", "SIKKIM", "TRIPURA",
    )
    express_dest_zones: tuple = ("SOUTH", "WEST")
    national_lzn_flag: str = "ROI"

    # Seller classes: all three pay the risk surcharge, only the first pays pickup.
    risk_seller_types: tuple = ("Non-FA", "FA", "WSR")
    pickup_seller_type: str = "Non-FA"

    # Fees and rates.
    pos_rate: Decimal = Decimal("0.012")
    risk_rate: Decimal = Decimal("0.001")
    processing_fee_pickup_seller: int = 10
    processing_fee_other: int = 5
    replacement_discount: int = 10
    handover_fee: int = 10

    # Seller-day first-mile volume tiers.
    volume_low: int = 70
    volume_high: int = 300


DEFAULT_POLICY = RevenuePolicy()

# Rate-card zone names, in the order the pricing rules produce them.
PRICING_ZONES = (
    "LOCAL", "ZONAL", "METRO_EXPRESS", "METRO_NONEXPRESS",
    "JK_NE", "ROI_EXPRESS", "ROI_STANDARD", "ROI_BLENDED",
)
