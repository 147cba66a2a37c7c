"""Derived columns from catalog templates.

``add_fields`` appends one column per entry, in declared order; an entry may
use a column added earlier in the same list.  Every entry is a projection
(``select("*", expr.alias(name))``), so derivation is narrow and shuffle-free,
apart from values over groups of rows.

Templates may hold any expression, windows included.  Values over a whole
group, and ranks, are computed without gathering a group in one task; see
``sluice.operators.groups``.
"""

from __future__ import annotations

import datetime as _dt
import logging
from typing import Any, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.catalog import Catalog
from sluice.operators.groups import GroupValue, lift, with_group_values
from sluice.operators.validate import taken_names

log = logging.getLogger(__name__)

class DerivationError(ValueError):
    """A derivation cannot be planned."""


def add_fields(
    df: DataFrame,
    entries: Sequence[Mapping[str, Any]],
    catalog: Catalog | None = None,
    run_ts: _dt.datetime | None = None,
) -> DataFrame:
    """Append ``{name, function, fields?, additional?}`` columns in order.

    ``fields`` is one field expression or a list; ``fieldN`` in the template
    is the Nth.  A name that already exists is refused, as it would give the
    output two columns of one name.
    """
    catalog = catalog or Catalog()
    out = df
    for e in entries:
        name = e["name"]
        if taken_names(out, [name]):
            raise DerivationError(f"derived column '{name}' already exists in the input")
        sql = catalog.bind(e["function"], e.get("fields"), e.get("additional"), run_ts)
        values: dict[GroupValue, str] = {}
        lifted = lift(sql, values)
        out = with_group_values(out, values).select("*", F.expr(lifted).alias(name)).drop(*values.values())
    return out


def check_entries(
    df_columns: Sequence[str],
    entries: Sequence[Mapping[str, Any]],
    catalog: Catalog,
) -> None:
    """Preflight for a derivation list: known functions, right field counts
    and no name clashes, without touching data."""
    names = list(df_columns)
    for e in entries:
        if "name" not in e or "function" not in e:
            raise DerivationError(f"a derived field needs 'name' and 'function': {dict(e)}")
        catalog.bind(e["function"], e.get("fields"), e.get("additional"), _dt.datetime.now(_dt.timezone.utc))
        if e["name"] in names:
            raise DerivationError(f"derived column '{e['name']}' already exists in the input")
        names.append(e["name"])
