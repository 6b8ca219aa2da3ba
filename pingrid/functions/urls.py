"""SQL expression builders for parsing the query parameters of logged URLs.

Logged URLs contain unescaped pipes, spaces, stray percent signs and duplicate keys, which
``parse_url`` and ``str_to_map`` cannot handle. Queries are instead split into a key list and an
array of values, and only the selected values are decoded. Spark evaluates higher-order functions in
slow interpreted mode, so each is guarded by a code-generated predicate that is false for most rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pingrid.functions.points import is_valid_point, extract_route_point
from pingrid.functions.text import case_insensitive_pattern, clean_field, literal
from pingrid.vocabulary import FIELD_KEYS

REQUEST_TEXT = "IF(path != '', path, coalesce(query_string, ''))"

_QUERY = literal(r"^[^?#]*\?([^#]*)")
_PARAMETER = literal("&(([^&=]*)=([^&]+))")
_ANY_FIELD = literal(
    "," + case_insensitive_pattern(key for keys in FIELD_KEYS.values() for key in keys)
)
_UNESCAPED_PERCENT = literal("%(?![0-9A-Fa-f]{2})")
_SURROGATE_START = literal("%[Ee][Dd](?=%[ABab])")
_DIRECTIONS_URL = literal(r"^[^?#]*(?i:/directions\.json)/*+(?:[?#]|\z)")
_DIRECTIONS_ENDPOINT = literal(r"(?i:/directions\.json)\z")


def is_directions_url(url: str) -> str:
    """Check whether the URL path points to the directions service."""
    return f"({url} RLIKE {_DIRECTIONS_URL})"


def is_directions_endpoint(api_type: str) -> str:
    """Check whether the logged endpoint is the directions service."""
    return f"({api_type} RLIKE {_DIRECTIONS_ENDPOINT})"


def extract_query_string(url: str) -> str:
    """Extract the text between ``?`` and ``#``, prefixing the first parameter with ``&``."""
    return f"'&' || regexp_extract({url}, {_QUERY})"


def extract_raw_parameters(query: str) -> str:
    """Extract the parameters with non-empty values as undecoded ``key=value`` strings."""
    return f"regexp_extract_all({query}, {_PARAMETER}, 1)"


def extract_raw_values(query: str) -> str:
    """Extract the undecoded values of the parameters matched by ``extract_raw_parameters``."""
    return f"regexp_extract_all({query}, {_PARAMETER}, 3)"


def decoded(text: str) -> str:
    """URL-decode plus signs and percent escapes, leaving malformed escapes unchanged."""
    needs_decoding = f"contains({text}, '%') OR contains({text}, '+')"
    sanitized = f"regexp_replace({text}, {_UNESCAPED_PERCENT}, '%25')"
    # Java would otherwise decode the three invalid bytes of a surrogate to a single U+FFFD.
    sanitized = f"regexp_replace({sanitized}, {_SURROGATE_START}, '%FF')"
    return f"IF({needs_decoding}, url_decode({sanitized}), {text})"


def extract_key_list(query: str) -> str:
    """Concatenate the keys matched by ``extract_raw_parameters``, prefixing each with a comma.

    Commas within a key are replaced with ``;``.
    """
    key_list = f"'&' || array_join(regexp_extract_all({query}, {_PARAMETER}, 2), '&')"
    for old, new in ((",", ";"), ("%2C", ";"), ("%2c", ";"), ("&", ",")):
        key_list = f"replace({key_list}, '{old}', '{new}')"
    return key_list


@dataclass(frozen=True)
class QueryParameters:
    """Builds parameter lookups over a query's key and value columns.

    ``keys`` holds the decoded result of ``extract_key_list`` and ``values`` holds the result of
    ``extract_raw_values``. The key list has a leading comma, so ``find_in_set`` returns position 2
    for the key of the value at index 0.
    """

    keys: str
    values: str

    def last_spelled(self, key_names: Sequence[str]) -> str:
        """Return the first raw value of the last distinct key in ``key_names``, ignoring case."""
        return self._first_value(f"try_element_at({self._spellings(key_names)}, -1)")

    def first_usable(self, field: str) -> str:
        """Return a field's first valid value, checking only the first value of each key variant."""
        key_variants = self._spellings(FIELD_KEYS[field])
        candidates = f"transform({key_variants}, key -> {self._first_value('key')})"
        for step in (decoded("text"), clean_field(field, "text")):
            candidates = f"transform({candidates}, text -> {step})"
        return f"IF({self.keys} RLIKE {_ANY_FIELD}, get(array_compact({candidates}), 0), NULL)"

    def first_pair(self, keys: Sequence[str], *, repeats: bool = False) -> str:
        """Return ``key`` and ``point`` of the first value starting with a valid coordinate pair.

        Keys are tried in the given order. Only the first value of each key is checked, unless
        ``repeats`` is set, in which case all its values are.
        """
        has_any_key = " OR ".join(
            f"find_in_set({literal(key)}, {self.keys}) > 0" for key in keys
        )
        positions = f"array(find_in_set(key, {self.keys}))"
        if repeats:
            positions = f"transform(split({self.keys}, ','), (name, at) -> IF(name = key, at + 1, 0))"
        candidates = f"transform(array_remove({positions}, 0), at -> {decoded(f'{self.values}[at - 2]')})"
        pair = f"named_struct('key', key, 'point', {extract_route_point('text')})"
        key_array = f"array({', '.join(map(literal, keys))})"
        pairs = f"flatten(transform({key_array}, key -> transform({candidates}, text -> {pair})))"
        is_valid = is_valid_point("pair.point.latitude", "pair.point.longitude")
        return f"IF({has_any_key}, get(filter({pairs}, pair -> {is_valid}), 0), NULL)"

    def _spellings(self, key_names: Sequence[str]) -> str:
        pattern = literal(f",({case_insensitive_pattern(key_names)})(?![^,])")
        return f"array_distinct(regexp_extract_all({self.keys}, {pattern}))"

    def _first_value(self, key: str) -> str:
        return f"get({self.values}, find_in_set({key}, {self.keys}) - 2)"
