"""Domain constants for the observation service and defaults for the gauge network."""

from dataclasses import dataclass
from datetime import date

# Quantity codes (column ``grootheid``): level in cm, discharge in m³/s, flow speed in m/s.
LEVEL = "WATHTE"
DISCHARGE = "Q"
FLOW_SPEED = "STROOMV"
QUANTITIES = (LEVEL, DISCHARGE, FLOW_SPEED)

# Every station reports levels; probe requests determine whether it also reports these quantities.
PROBED_QUANTITIES = (DISCHARGE, FLOW_SPEED)

# Process types (column ``proces_type``): a sensor reading or a model forecast.
MEASURED = "meting"
FORECAST = "verwachting"

# Vertical datums (column ``hoedanigheid``): Dutch (NAP), Belgian (TAW), and not applicable.
LEVEL_DATUM = "NAP"
BORDER_DATUM = "TAW"
NO_DATUM = "NVT"

# Surface water is the only medium requested.
SURFACE_WATER = "OW"

# Request types (column ``run_kind``).
BACKFILL = "backfill"
POLL = "poll"
PROBE = "probe"

# The service uses values at or above this threshold as "no data" sentinels.
NO_DATA_THRESHOLD = 999999

# Maximum number of data points the service returns per response.
MAX_POINTS = 160_000

# Station threshold columns in ascending order, followed by those highlighted in reports.
THRESHOLDS = (
    "verlaagd",
    "normaal_min",
    "normaal_max",
    "licht_verhoogd",
    "verhoogd",
    "hoogwater",
    "extreem_hoogwater",
)
LOW_THRESHOLD = "verlaagd"
WARNING_THRESHOLD = "licht_verhoogd"
HIGH_THRESHOLDS = ("licht_verhoogd", "verhoogd", "hoogwater", "extreem_hoogwater")

# Official alarm levels in ascending severity. Their heights are separate from the thresholds.
ALARMS = ("yellow", "orange", "red")

FLOOD_SEASON_MONTHS = (11, 12, 1, 2, 3)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Gauges are expected to report once per ten-minute slot.
SLOT_SECONDS = 600
SLOTS_PER_DAY = SECONDS_PER_DAY // SLOT_SECONDS

# Composite key of the fact table, which uniquely identifies a reading.
FACT_KEY = ("station_id", "measured_at", "proces_type", "grootheid")


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"period ends ({self.last_day}) before it starts ({self.first_day})"
            )

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def slots(self) -> int:
        """Expected number of readings per gauge in the period, assuming no outages."""
        return self.days * SLOTS_PER_DAY


BACKFILL_PERIOD = Period(date(2023, 1, 1), date(2026, 3, 31))
CALENDAR_PERIOD = Period(date(2023, 1, 1), date(2026, 12, 31))

# Train/test split: models are trained on earlier dates and evaluated from this date onward.
FIRST_TEST_DAY = date(2025, 1, 1)
