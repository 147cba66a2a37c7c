"""Rule and function catalog."""

from sluice.functions.catalog import BUILTINS, Catalog, CatalogEntry, CatalogError, field_label, split_fields

__all__ = ["BUILTINS", "Catalog", "CatalogEntry", "CatalogError", "field_label", "split_fields"]
