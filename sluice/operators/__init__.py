"""DataFrame operators: validation, derivation and quarantine reports."""

from sluice.operators.derive import add_fields
from sluice.operators.validate import RuleCheck, Validation, error_list, plan, plan_step, split

__all__ = ["RuleCheck", "Validation", "add_fields", "error_list", "plan", "plan_step", "split"]
