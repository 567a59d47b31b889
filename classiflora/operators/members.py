"""Extract the JSON members of request bodies: an example per-record function for `flat_map_records`."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

MEMBERS_SCHEMA = "request_id bigint, member string, kind string, string_value string"

_JSON_TYPE_NAMES = {
    float: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


_STRICT_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)


def list_members(request: dict) -> Iterator[dict]:
    """Yield one record per top-level member of `body`, or nothing if it is not a strict JSON object."""
    try:
        members = _STRICT_DECODER.decode(request["body"] or "")
    except (ValueError, RecursionError):
        return
    for name, value in members.items() if isinstance(members, dict) else ():
        yield {
            "request_id": request["request_id"],
            "member": _replace_lone_surrogates(name),
            "kind": _JSON_TYPE_NAMES[type(value)],
            "string_value": (
                _replace_lone_surrogates(value) if isinstance(value, str) else None
            ),
        }


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with U+FFFD. JSON escapes allow them, but UTF-8 cannot encode them."""
    return (
        text
        if text.isascii()
        else _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
    )
