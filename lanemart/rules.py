"""Business rules for filtering the network's traffic and interpreting its codes."""

import json
from dataclasses import dataclass, fields
from datetime import date
from typing import Self

from lanemart.errors import ConfigurationError
from lanemart.feeds import CATALOG, Feed


@dataclass(frozen=True)
class Rules:
    """Deployment-specific participant names, codes and cutover dates."""

    # Earliest dates to publish for the order feeds and the catalogue.
    start_day: date = date(2023, 11, 1)
    catalog_start_day: date = date(2023, 11, 1)
    # Seller apps that only send test traffic (exact name match).
    staging_sellers: tuple[str, ...] = ("staging.gateway.example",)
    # Case-insensitive keywords that identify a carrier or booking app as a test system.
    test_carrier_words: tuple[str, ...] = ("test", "preprod")
    test_booker_words: tuple[str, ...] = ("test", "demoproject")
    # Error codes indicating that a carrier rejected a booking.
    rejection_codes: tuple[str, ...] = ("65001", "66001")
    # Carriers always treated as point-to-point, regardless of the reported shipment type.
    point_to_point_carriers: tuple[str, ...] = ("lsp.zolvik.example",)
    # From this date, point-to-point bookings cancelled without an assigned agent are excluded.
    unassigned_cancel_cutover: date = date(2024, 5, 1)
    # Expected domain code for each retail feed.
    b2c_domain_code: str = "nic2004:52110"
    b2b_domain_code: str = "NET:RET10"
    voucher_domain_code: str = "NET:FIS10"

    def first_day_of(self, feed: Feed) -> date:
        """Return the earliest date to publish for ``feed``."""
        return self.catalog_start_day if feed is CATALOG else self.start_day

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Create rules from a JSON object of overrides. Dates use the ``yyyy-MM-dd`` format."""
        defaults = {field.name: field.default for field in fields(cls)}
        overrides = {}
        for name, value in json.loads(text).items():
            match defaults.get(name), value:
                case None, _:
                    raise ConfigurationError(f"unknown rule {name!r}")
                case date(), str():
                    overrides[name] = date.fromisoformat(value)
                case tuple(), list():
                    overrides[name] = tuple(map(str, value))
                case str(), str():
                    overrides[name] = value
                case default, _:
                    raise ConfigurationError(
                        f"rule {name!r} needs a value like {default}"
                    )
        return cls(**overrides)


DEFAULT_RULES = Rules()
