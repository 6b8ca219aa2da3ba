"""Field names, keywords, area levels and regex patterns used to identify locations.

The patterns behave identically in Java and Python. They use possessive quantifiers to keep
matching linear-time on very long strings.
"""

# Levels of the area hierarchy.
PINCODE_LEVEL = 55
DISTRICT_LEVEL = 8
STATE_LEVEL = 9

# URL parameters and JSON keys that contain a coordinate (case-insensitive).
LATITUDE_KEYS = ("lat", "latitude")
LONGITUDE_KEYS = ("lng", "lon", "long", "longitude")

# URL parameters that contain a list of points, in priority order (case-sensitive).
ROUTE_KEYS = ("origins", "origin", "source", "path")
ORIGIN_KEYS = ("origin", "origins")
DESTINATION_KEY = "destination"

# URL parameters and JSON keys that contain explicit address fields (case-insensitive).
FIELD_KEYS = {
    "pincode": ("pincode", "pin_code", "postal_code", "zip", "zipcode"),
    "district": ("district",),
    "state": ("state",),
    "address": ("address", "formatted_address", "display_name"),
}
FIELDS = tuple(FIELD_KEYS)
GEOGRAPHY = ("pincode", "district", "state")

# Placeholders that callers send instead of a real name (case-insensitive).
PLACEHOLDER_VALUES = ("", "yes", "no", "true", "false", "null", "none", "n/a", "na")

# Top-level response status values that indicate a failure (case-insensitive).
FAILURE_STATUSES = ("failure", "failed", "error", "err")

# Unicode whitespace, as literal characters and as a regex character class.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

# Numbers: a full-string decimal, a non-finite value, and an unsigned number embedded in text.
DECIMAL_PATTERN = r"[-+]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?+"
NON_FINITE_PATTERN = r"[-+]?(?i:nan|inf|infinity)"
UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]*+\.[0-9]++|[0-9]++)"

# A WKT point (longitude first) and a coordinate pair in free text (latitude first).
_ORDINATE_PATTERN = rf"([-+]?{UNSIGNED_NUMBER_PATTERN}(?:[eE][-+]?[0-9]++)?)"
WKT_POINT_PATTERN = rf"(?i:POINT){WHITESPACE_PATTERN}*+\({WHITESPACE_PATTERN}*+{_ORDINATE_PATTERN}{WHITESPACE_PATTERN}++{_ORDINATE_PATTERN}{WHITESPACE_PATTERN}*+\)"
COORDINATE_PAIR_PATTERN = r"(-?\d{1,2}\.\d++),\s*+(-?\d{1,3}\.\d++)"

# A pincode in a payload: six digits, optionally followed by a dash and a locality.
PINCODE_PATTERN = (
    rf"([0-9]{{6}})(?:{WHITESPACE_PATTERN}*+[-–]{WHITESPACE_PATTERN}*+[^\n]*+)?"
)
