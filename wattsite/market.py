"""Market names and constants shared by all jobs.

A *price frame* is a DataFrame with these non-null columns:

* ``settlement_point``: the grid location, matched exactly;
* ``ts``: the wall-clock time of the price (``timestamp_ntz``);
* ``price``: dollars per MWh;
* ``seq``: any sortable tiebreaker for prices with the same point and timestamp.

Operators that take ``by`` treat each value of those columns as a separate study, so that many
studies run as one Spark job.
"""

POINT = "settlement_point"

DEFAULT_HUB = "HB_NORTH"

# The trading hubs and load zones that come first in every candidate list, in this order.
TRADING_HUBS = ("HB_NORTH", "HB_SOUTH", "HB_WEST", "HB_HOUSTON")
LOAD_ZONES = ("LZ_NORTH", "LZ_SOUTH", "LZ_WEST", "LZ_HOUSTON")
CORE_POINTS = TRADING_HUBS + LOAD_ZONES

# The point type of a resource node, where a plant connects to the grid.
RESOURCE_NODE = "RN"

# Length of a report interval, and of one full charge or discharge of the battery.
INTERVAL_MINUTES = 15
BATTERY_MINUTES = 180

# Prices in dollars per MWh above which an interval is a spike.
SPIKE_THRESHOLDS = (500, 1000)

# Values closer than this are treated as equal, so floating-point noise cannot affect comparisons.
TOLERANCE = 1e-9

# Model features for each point, in the same order as the model weights.
SPREAD_FEATURES = ("spread_p90", "spread_p95", "spread_mean")
EXPOSURE_FEATURES = (
    "cheap_freq_lt0",
    "spike_freq_gt500",
    "spike_runlen_gt500",
    "spike_freq_gt1000",
    "spike_runlen_gt1000",
)
BASIS_FEATURES = (
    "basis_abs_p95",
    "basis_abs_p99",
    "basis_sign_flip_rate",
    "basis_extreme_avg_runlen",
)
FEATURES = SPREAD_FEATURES + EXPOSURE_FEATURES + BASIS_FEATURES
