"""Native column expressions: per-row work that stays inside generated code."""
