"""Column expressions for time arithmetic, call KPIs, row validation, display formatting and the JSON wire format."""
