"""Default names and settings for jobs."""

from datetime import date

# Seller names of our own offers, the comparison site's offers and all eBay listings.
OUR_SELLER = "Our company"
COMPARISON_SELLER = "Idealo marketplace"
EBAY_SELLER = "Ebay"

# Placeholders for pages with a missing name or price.
MISSING_NAME = "N/A"
SOLD_OUT = "Sold Out"

# The comparison site and its search locale (language and country).
SITE = "vergleich.example"
LOCALE = "de"

# Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own date.
RUN_DATE = date(2026, 1, 6)

# Default what-if scenario: three weeks of 0.2% daily drift, ending in a 15% cut to our prices.
PLAN_START = date(2026, 1, 6)
PLAN_END = date(2026, 1, 26)
DAILY_RATE = 0.002
PRICE_CUT_FACTOR = 0.85
