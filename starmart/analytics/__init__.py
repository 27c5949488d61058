"""Reports and data marts.

Reports read raw businesses, users and check-ins, plus staged reviews and tips. As in the fact tables, a review
or tip counts only if its business and user both exist. A location is a (state, city) pair with no normalization,
and null is treated as a distinct value. Each report aggregates activity to its own grain before joining to
businesses.
"""

CITY_COLUMNS = ("state", "city")
LOCATION_HIERARCHY = ("state", "city", "postal_code")
