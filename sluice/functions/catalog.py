"""The rule and function catalog.

A catalog maps a name to a Spark SQL template. Templates refer to their
arguments through markers: ``field1``, ``field2``, ... stand for the first,
second, ... listed field and ``additional`` for the entry's extra argument.
Rules are boolean templates used to accept or reject rows; functions are
templates whose value becomes a derived column.  Either kind may be used as a
derived column (a rule then becomes a boolean flag).

Binding a template is a single pass over its text: markers are replaced by
the caller's field expressions (wrapped in parentheses so operator precedence
is kept), ``additional`` by the raw extra argument (inserted as written), and ``current_timestamp``
by the run's timestamp literal so that every output of a run shares one
value.  Quoted strings and back-quoted identifiers are left untouched.  The
resulting SQL is handed to Spark, which parses, type-checks and optimises it;
fields, extra arguments and templates are therefore SQL code and must come
from trusted specs.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass
from typing import Iterable, Mapping, Sequence

RULE = "rule"
FUNCTION = "function"


class CatalogError(ValueError):
    """A catalog entry is missing or cannot be bound to the given fields."""


@dataclass(frozen=True)
class CatalogEntry:
    """One named template.

    ``atomic_only`` marks templates that judge a value by its text form and
    so cannot take arrays, maps or structs.
    """

    name: str
    kind: str
    template: str
    atomic_only: bool = False
    description: str = ""

    @property
    def arity(self) -> int:
        """The number of fields the template needs: its highest marker."""
        numbers = [int(m.group("n")) for m in _TOKEN.finditer(self.template) if m.group("n")]
        return max(numbers, default=0)


# The built-in entries.  notNull, notEmpty and current_timestamp are the
# standard catalog; concat is the documented string function.  notEmpty casts
# its argument to text so that numbers, dates and timestamps are judged by
# their text form in both ANSI and non-ANSI sessions.
BUILTINS: tuple[CatalogEntry, ...] = (
    CatalogEntry("notNull", RULE, "field1 IS NOT NULL", description="value is present"),
    CatalogEntry(
        "notEmpty",
        RULE,
        "CAST(field1 AS STRING) != ''",
        atomic_only=True,
        description="value is present and not the empty string",
    ),
    CatalogEntry("current_timestamp", FUNCTION, "CURRENT_TIMESTAMP", description="processing time of the run"),
    CatalogEntry("concat", FUNCTION, "concat(field1, field2)", description="joins two strings; null if either is null"),
)

# Quoted strings and back-quoted identifiers are matched first so that
# markers inside them are never replaced.
_TOKEN = re.compile(
    r"""(?P<quoted>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)"""
    r"""|\bfield(?P<n>[0-9]+)\b"""
    r"""|(?P<additional>\badditional\b)"""
    r"""|(?P<now>\b(?i:current_timestamp)\b(?:\s*\(\s*\))?)"""
)


def timestamp_literal(ts: _dt.datetime) -> str:
    """Spark SQL literal for an instant, independent of the session time zone."""
    if ts.tzinfo is None:
        raise CatalogError("the run timestamp must carry a time zone")
    utc = ts.astimezone(_dt.timezone.utc)
    return "TIMESTAMP'" + utc.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z'"


def split_fields(text: str) -> list[str]:
    """Split comma-separated field text at top-level commas only.

    ``"bonus,salary"`` gives two fields, while ``"coalesce(a, b)"`` stays one.
    """
    parts: list[str] = []
    depth = 0
    quote = ""
    start = 0
    for i, ch in enumerate(text):
        if quote:
            if ch == quote:
                quote = ""
        elif ch in "'\"`":
            quote = ch
        elif ch in "([":
            depth += 1
        elif ch in ")]":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i].strip())
            start = i + 1
    parts.append(text[start:].strip())
    return [p for p in parts if p]


def field_label(fields: str | Sequence[str]) -> str:
    """How a field appears in messages: as written, or as list text for lists."""
    if isinstance(fields, str):
        return fields
    return str(list(fields))


class Catalog:
    """Name -> template lookup with binding.

    ``Catalog()`` holds the built-ins.  ``extend`` returns a new catalog with
    more entries; an entry whose name already exists replaces it.
    """

    def __init__(self, entries: Iterable[CatalogEntry] = BUILTINS):
        self._entries: dict[str, CatalogEntry] = {}
        for e in entries:
            self._entries[e.name] = e

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> CatalogEntry:
        try:
            return self._entries[name]
        except KeyError:
            raise CatalogError(f"'{name}' is not in the catalog") from None

    def names(self) -> list[str]:
        return list(self._entries)

    def extend(self, entries: Mapping[str, str] | Iterable[CatalogEntry], replace: bool = True) -> "Catalog":
        """Add entries: a mapping of name -> template (kind function) or
        CatalogEntry objects.  With ``replace`` false, names already present
        keep their current definition."""
        merged = dict(self._entries)
        if isinstance(entries, Mapping):
            items = [CatalogEntry(n, FUNCTION, t) for n, t in entries.items()]
        else:
            items = list(entries)
        for e in items:
            if e.name in merged and not replace:
                continue
            merged[e.name] = e
        return Catalog(merged.values())

    @classmethod
    def from_rows(cls, rows: Iterable[Mapping], base: "Catalog | None" = None) -> "Catalog":
        """Catalog from rows holding rule_name, kind, template (and
        optionally description), merged over ``base`` (the built-ins by
        default).  Built-in names keep their built-in definition, so
        notEmpty stays safe on non-string columns."""
        entries = [
            CatalogEntry(r["rule_name"], r["kind"], r["template"], description=r.get("description") or "")
            for r in rows
        ]
        return (base or cls()).extend(entries, replace=False)

    def bind(
        self,
        name: str,
        fields: str | Sequence[str] | None = None,
        additional: str | None = None,
        run_ts: _dt.datetime | None = None,
    ) -> str:
        """Fill the template of ``name`` and return Spark SQL text.

        ``fields`` is one field expression or a list of them; ``fieldN`` is
        the Nth.  The number of fields must equal the template's highest
        marker.  ``additional`` replaces the whole word ``additional`` and is
        inserted as raw SQL, so a string literal carries its own quotes.
        """
        entry = self[name]
        if fields is None:
            field_list: list[str] = []
        elif isinstance(fields, str):
            field_list = [fields]
        else:
            field_list = [str(f) for f in fields]
        need = entry.arity
        if len(field_list) != need:
            raise CatalogError(
                f"'{name}' takes {need} field(s) ({entry.template!r}) but {len(field_list)} were given: {field_list}"
            )
        uses_additional = any(m.group("additional") for m in _TOKEN.finditer(entry.template))
        if uses_additional and additional is None:
            raise CatalogError(f"'{name}' needs an additional argument ({entry.template!r})")

        def fill(m: re.Match) -> str:
            if m.group("quoted"):
                return m.group(0)
            if m.group("n"):
                return "(" + field_list[int(m.group("n")) - 1] + ")"
            if m.group("additional"):
                return str(additional)
            if run_ts is None:
                return m.group(0)
            return timestamp_literal(run_ts)

        return _TOKEN.sub(fill, entry.template)
