"""Configurable business rules and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Time-of-day slots, numbered so that they sort in order on a dashboard.
SLOT_LABELS = (
    "01 - Early",
    "02 - Breakfast",
    "03 - Lunch",
    "04 - Afternoon",
    "05 - Dinner",
)

# Maps the app codes used in reviews and facts to the sales channels used in order lines.
CHANNELS = {"RP": "rappi", "PY": "peya"}

# Maps each upper-case app alias accepted in requests to its app code.
APP_CODES = {
    name: code for code, channel in CHANNELS.items() for name in (code, channel.upper())
}

DEFAULT_COUNTRY = "AR"
DEFAULT_APP = "RP"

# Maps each fact to its table name, in write order.
FACT_TABLES = {
    "slot": "fct_slot_scores",
    "option": "fct_option_scores",
    "product": "fct_product_scores",
}

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Maps raw review tags to the canonical tags used in reports.
TAG_SYNONYMS = {
    "Missing item(s)": "It wasn't what I ordered (missing items[s])",
    "It wasn't what I ordered": "It wasn't what I ordered (missing items[s])",
    "Great experience": "Exactly as I ordered (great experience)",
    "Exactly as I ordered": "Exactly as I ordered (great experience)",
    "Food quality": "Food & Ingredients quality",
    "Ingredient's quality": "Food & Ingredients quality",
    "Put all ingredients": "Food & Ingredients quality",
}


@dataclass(frozen=True)
class SlotBounds:
    """Start hour of each time slot. The weekend starts with Friday's dinner slot."""

    breakfast: int = 8
    lunch: int = 11
    afternoon: int = 16
    dinner: int = 19

    def __post_init__(self) -> None:
        if not 0 < self.breakfast < self.lunch < self.afternoon < self.dinner < 24:
            raise ValueError(f"slots must start at rising hours from 1 to 23: {self}")

    @property
    def starts(self) -> tuple[int, ...]:
        """The start hours of all slots except the first, which starts at midnight."""
        return self.breakfast, self.lunch, self.afternoon, self.dinner


@dataclass(frozen=True)
class ProductEligibility:
    """Thresholds for including a product in the product fact table.

    A product needs more than ``min_reviews`` reviews and at least ``min_coeff`` days on sale per
    review. The filter therefore keeps rarely reviewed products and drops the best sellers.
    """

    min_coeff: float = 4
    min_reviews: int = 4


@dataclass(frozen=True)
class Selection:
    """Filters that select the order lines and reviews for one fact build.

    Attributes:
        country: The country partition of both inputs.
        app: The code of the sales channel whose order lines are read.
        reviews_app: The app partition of the reviews. It is not derived from ``app``.
        as_of: Reference date for an incremental read of the previous and current month. ``None``
            reads the full history.
        filed_before: Read only order line partitions before this date, to reproduce an earlier run.
        reviewed_before: Read only reviews submitted before this date.
    """

    country: str = DEFAULT_COUNTRY
    app: str = DEFAULT_APP
    reviews_app: str = DEFAULT_APP
    as_of: date | None = None
    filed_before: date | None = None
    reviewed_before: date | None = None

    def __post_init__(self) -> None:
        for code in (self.app, self.reviews_app):
            if code not in CHANNELS:
                raise ValueError(
                    f"unknown app {code!r}; expected one of {sorted(CHANNELS)}"
                )

    @property
    def channel(self) -> str:
        """The app partition of the order lines."""
        return CHANNELS[self.app]

    @property
    def scope(self) -> dict[str, str]:
        """The column values that identify this build's rows in a shared fact table."""
        return {"country": self.country, "app": self.app}

    @property
    def window_start(self) -> date | None:
        """The first day of the month before ``as_of``."""
        if self.as_of is None:
            return None
        return (self.as_of - timedelta(days=self.as_of.day)).replace(day=1)

    @property
    def window_months(self) -> tuple[str, ...]:
        """The two months of the incremental window, formatted as ``yyyy-MM``."""
        return tuple(f"{day:%Y-%m}" for day in (self.window_start, self.as_of) if day)
