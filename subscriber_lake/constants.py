"""Fixed business values of the warehouse."""

import datetime as _dt

# The calendar dimension covers these days, both ends included.
CALENDAR_START = _dt.date(2021, 1, 1)
CALENDAR_END = _dt.date(2024, 12, 31)

# Fixed plan ids by (subscription type, monthly revenue), as the fact load
# historically mapped them; any other pair maps to no plan.
FIXED_PLAN_IDS = {
    ("Basic", 10): 13, ("Basic", 11): 6, ("Basic", 12): 8,
    ("Basic", 13): 11, ("Basic", 14): 10, ("Basic", 15): 18,
    ("Standard", 10): 1, ("Standard", 11): 3, ("Standard", 12): 9,
    ("Standard", 13): 16, ("Standard", 14): 12, ("Standard", 15): 2,
    ("Premium", 10): 14, ("Premium", 11): 17, ("Premium", 12): 4,
    ("Premium", 13): 15, ("Premium", 14): 7, ("Premium", 15): 5,
}

# Declared character limits of text columns (trailing blanks do not count).
TEXT_LIMITS = {
    "subscriber_feed": {
        "subscription_type": 50, "join_date": 50, "last_payment_date": 50,
        "country": 50, "gender": 10, "device": 50,
    },
    "subscriber_silver": {"subscription_type": 50, "country": 50, "gender": 10, "device": 50},
    "account_dim": {"gender": 20, "country": 50},
    "device_dim": {"device": 50},
    "plan_dim": {"subscription_type": 255},
}

# Age above which the documented silver rule drops a subscriber.
MAX_PLAUSIBLE_AGE = 110

# The plan types the business sells.
PLAN_TYPES = ["Basic", "Standard", "Premium"]
