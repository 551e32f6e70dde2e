"""A lenient reader for one JSON object, mostly for its fields ``id`` and ``name``.

Producers in the wild write payloads that strict JSON rejects. The reader
accepts what a lenient consumer accepts:

* field names unquoted, single- or double-quoted;
* strings single- or double-quoted, with JSON escapes (and ``\\'``);
* unquoted scalar values, which are taken as their literal text;
* comments ``/* */``, ``//`` and ``#`` to the end of the line, counted as
  white space.

Numbers and booleans are returned as the literal text written (``1.50`` stays
``1.50``), ``null`` as ``None``. A repeated field's last value wins and fields
other than ``id`` and ``name`` are skipped, including nested ones. Only white
space may surround the object.

``read_event`` returns ``(id, name, defect)``; ``defect`` is ``None`` for a
readable record, ``"unparseable"`` when the text is not one such object and
``"nested_value"`` when ``id`` or ``name`` holds an object or array.
``read_types`` returns the type of every field instead.

This is the per-row helper behind the slow path of
:func:`eventflow.functions.events.decode_events`; records in the producer's
canonical compact form never reach it.
"""

from __future__ import annotations

import re

UNPARSEABLE = "unparseable"
NESTED_VALUE = "nested_value"

_JSON_WS = " \t\n\r"
_ESCAPES = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n",
            "r": "\r", "t": "\t", "'": "'"}
_STOP = {'"': re.compile(r'["\\]'), "'": re.compile(r"['\\]")}
# Characters that end an unquoted name or scalar.
_BARE = re.compile(r"""(?:[^ \t\n\r,:{}\[\]"'/#]|/(?![/*]))+""")
_HEX4 = re.compile(r"[0-9a-fA-F]{4}")
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")


class _Unreadable(Exception):
    pass


def _skip_ws(s: str, i: int) -> int:
    n = len(s)
    while i < n:
        c = s[i]
        if c in _JSON_WS:
            i += 1
        elif c == "/" and s.startswith("/*", i):
            end = s.find("*/", i + 2)
            if end < 0:
                raise _Unreadable
            i = end + 2
        elif c == "#" or (c == "/" and s.startswith("//", i)):
            nl = [p for p in (s.find("\n", i), s.find("\r", i)) if p >= 0]
            i = min(nl) if nl else n
        else:
            break
    return i


def _string(s: str, i: int) -> tuple[str, int]:
    quote = s[i]
    stop = _STOP[quote]
    i += 1
    parts: list[str] = []
    while True:
        m = stop.search(s, i)
        if m is None:
            raise _Unreadable
        j = m.start()
        parts.append(s[i:j])
        if s[j] == quote:
            return "".join(parts), j + 1
        # backslash escape
        if j + 1 >= len(s):
            raise _Unreadable
        e = s[j + 1]
        if e == "u":
            code, i = _unicode_escape(s, j)
            parts.append(code)
        elif e in _ESCAPES:
            parts.append(_ESCAPES[e])
            i = j + 2
        else:
            raise _Unreadable


def _unicode_escape(s: str, j: int) -> tuple[str, int]:
    if not _HEX4.fullmatch(s, j + 2, j + 6):
        raise _Unreadable
    cp = int(s[j + 2:j + 6], 16)
    end = j + 6
    if 0xD800 <= cp <= 0xDBFF and s.startswith("\\u", end) and _HEX4.fullmatch(s, end + 2, end + 6):
        low = int(s[end + 2:end + 6], 16)
        if 0xDC00 <= low <= 0xDFFF:
            return chr(0x10000 + ((cp - 0xD800) << 10) + (low - 0xDC00)), end + 6
    if 0xD800 <= cp <= 0xDFFF:
        # A lone surrogate has no UTF-8 form.
        return "\ufffd", end
    return chr(cp), end


def _bare(s: str, i: int) -> tuple[str, int]:
    m = _BARE.match(s, i)
    if m is None:
        raise _Unreadable
    return m.group(), m.end()


def _after_name(s: str, i: int) -> int:
    """Where the value of the field named at ``i`` starts."""
    return _field(s, i)[1]


def _field(s: str, i: int) -> tuple[str, int]:
    if i >= len(s):
        raise _Unreadable
    name, i = _string(s, i) if s[i] in "\"'" else _bare(s, i)
    i = _skip_ws(s, i)
    if not s.startswith(":", i):
        raise _Unreadable
    return name, _skip_ws(s, i + 1)


def _skip_nested(s: str, i: int) -> int:
    """The index after the object or array at ``i``, however deep it nests."""
    closers: list[str] = []
    while True:
        if i >= len(s):
            raise _Unreadable
        if s[i] in "{[":
            closers.append("}" if s[i] == "{" else "]")
            i = _skip_ws(s, i + 1)
            if not s.startswith(closers[-1], i):
                i = _after_name(s, i) if closers[-1] == "}" else i
                continue
        else:
            _, i = _string(s, i) if s[i] in "\"'" else _bare(s, i)
        while True:
            i = _skip_ws(s, i)
            if s.startswith(closers[-1], i):
                closers.pop()
                i += 1
                if not closers:
                    return i
            elif s.startswith(",", i):
                i = _skip_ws(s, i + 1)
                i = _after_name(s, i) if closers[-1] == "}" else i
                break
            else:
                raise _Unreadable


def _value(s: str, i: int):
    """Returns ((kind, text), next index); kind is 'object', 'array', 'string', 'null' or 'bare'."""
    if i >= len(s):
        raise _Unreadable
    if s[i] in "{[":
        return ("object" if s[i] == "{" else "array", None), _skip_nested(s, i)
    if s[i] in "\"'":
        text, i = _string(s, i)
        return ("string", text), i
    token, i = _bare(s, i)
    return ("null", None) if token == "null" else ("bare", token), i


def _object(s: str, i: int, fields: dict) -> int:
    i = _skip_ws(s, i + 1)
    if s.startswith("}", i):
        return i + 1
    while True:
        key, i = _field(s, i)
        fields[key], i = _value(s, i)
        i = _skip_ws(s, i)
        if s.startswith("}", i):
            return i + 1
        if not s.startswith(",", i):
            raise _Unreadable
        i = _skip_ws(s, i + 1)


def _read(text: str | None) -> dict | None:
    """The (kind, text) of each field's last value, or None when ``text`` is not one object."""
    fields: dict = {}
    try:
        i = _skip_ws(text or "", 0)
        if not text or not text.startswith("{", i):
            return None
        i = _object(text, i, fields)
        return fields if _skip_ws(text, i) == len(text) else None
    except _Unreadable:
        return None


def read_event(text: str | None) -> tuple[str | None, str | None, str | None]:
    """Read ``text`` as one lenient JSON object; see the module docstring."""
    fields = _read(text)
    if fields is None:
        return None, None, UNPARSEABLE
    (id_kind, event_id), (name_kind, name) = (fields.get(f, ("null", None)) for f in ("id", "name"))
    if {id_kind, name_kind} & {"object", "array"}:
        return None, None, NESTED_VALUE
    return event_id, name, None


def read_types(text: str | None) -> dict[str, str] | None:
    """The JSON type of each top-level field, or None when ``text`` is not one lenient object.

    An unquoted value that is no number, boolean or null is a string.
    """
    fields = _read(text)
    return fields if fields is None else {field: _type(*value) for field, value in fields.items()}


def _type(kind: str, text: str | None) -> str:
    if kind != "bare":
        return kind
    if text in ("true", "false"):
        return "boolean"
    return "number" if _NUMBER.fullmatch(text) else "string"
