"""Business rules shared across jobs, used as keyword argument defaults."""

from datetime import date

# Interaction weights per view, cart addition and purchased unit. Other events have zero weight.
EVENT_WEIGHTS = {"product_view": 1, "add_to_cart": 3}
PURCHASE_WEIGHT = 5

# Event types that do not require a product ID, and the placeholder that trackers send for a missing ID.
PRODUCT_FREE_EVENTS = ("page_view", "checkout_start")
MISSING_PRODUCT_PLACEHOLDER = "nan"

# A customer is a churn risk after this many days without a purchase, and high-value above this spend.
CHURN_DAYS = 90
HIGH_VALUE_SPEND_THRESHOLD = 100.0

# The order export is incomplete from the cutoff onward. Forecasts are evaluated on the weeks from the holdout start.
SALES_CUTOFF = date(2018, 8, 20)
HOLDOUT_START = date(2018, 6, 1)

# Fraction of rows held out for testing, and the seed for all random operations.
TEST_FRACTION = 0.2
SEED = 42
