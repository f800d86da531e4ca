"""Table operators: mapping, cleansing, sinks, catalog, audits and reports."""
