"""Business defaults shared across jobs."""

from datetime import date

# Jobs never read the current date from the system clock, so reruns are reproducible. This is the
# default when the caller omits ``as_of``; scheduled runs pass it explicitly.
AS_OF = date(2025, 3, 1)

# A customer or product with no activity for longer than this is considered inactive.
INACTIVITY_DAYS = 30

# Event types emitted by the shop's tracker.
VIEW = "view"
CLICK = "click"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CLICK, PURCHASE)
