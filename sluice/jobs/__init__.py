"""Named jobs over the person landing tables.

Each job is a function of (spark, data_dir) returning a DataFrame; data_dir
holds the Parquet tables person_raw, person_lines, landing_batches,
rule_catalog and field_rules.
"""
