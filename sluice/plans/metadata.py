"""Validations declared in rule metadata tables instead of a hand-written spec.

``field_rules`` rows declare, per flow, which rule checks which field:
``flow_name, step_name, step_no, source_name, field, rule_name, rule_order,
additional``.  A flow's steps run in ``step_no`` order and a step's rules in
``rule_order``.  ``field`` is SQL text; a comma-separated list at top level
means a multi-field rule.  The tables are metadata: they are read once on the
Spark driver (with a size bound) and turned into an ordinary spec.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass
from typing import Any, Iterable, Mapping

from sluice.functions.catalog import Catalog, CatalogError
from sluice.operators.validate import rules_from_fields


@dataclass(frozen=True)
class FlowRules:
    """The staged validation of one flow."""

    flow_name: str
    source_name: str
    step_names: list[str]
    step_numbers: list[int]
    steps: list[list[dict[str, Any]]]

    def rule_names(self) -> list[str]:
        return [r["rule"] for s in self.steps for v in s for r in v["validations"]]

    def check_catalog(self, catalog: Catalog) -> None:
        """Refuse a flow naming a rule that the catalog lacks."""
        missing = [n for n in self.rule_names() if n not in catalog]
        if missing:
            raise CatalogError(f"flow '{self.flow_name}' uses rule(s) missing from the catalog: {sorted(set(missing))}")

    def transformations(self) -> list[dict[str, Any]]:
        """The flow's steps as spec transformations."""
        return [
            {"name": name, "type": "validate_fields", "params": {"input": self.source_name, "validations": step}}
            for name, step in zip(self.step_names, self.steps)
        ]


def flows_from_rows(rows: Iterable[Mapping[str, Any]]) -> dict[str, FlowRules]:
    """Group field_rules rows into flows, in order of first appearance of
    each flow name."""
    by_flow: "OrderedDict[str, list[Mapping[str, Any]]]" = OrderedDict()
    for r in rows:
        by_flow.setdefault(r["flow_name"], []).append(r)
    flows = {}
    for name, rs in by_flow.items():
        rs = sorted(rs, key=lambda r: (r["step_no"], r["rule_order"], r.get("rule_id") or 0))
        sources = {r["source_name"] for r in rs}
        if len(sources) != 1:
            raise ValueError(f"flow '{name}' validates several sources {sorted(sources)}; declare one flow per source")
        steps: "OrderedDict[int, tuple[str, list]]" = OrderedDict()
        for r in rs:
            extra = r.get("additional")
            rule = {"rule": r["rule_name"], "additional": None if extra is None else str(extra)}
            steps.setdefault(r["step_no"], (r["step_name"], []))[1].append(
                {"field": rules_from_fields(r["field"]), "validations": [rule]}
            )
        flows[name] = FlowRules(
            flow_name=name,
            source_name=rs[0]["source_name"],
            step_names=[v[0] for v in steps.values()],
            step_numbers=list(steps.keys()),
            steps=[v[1] for v in steps.values()],
        )
    return flows
