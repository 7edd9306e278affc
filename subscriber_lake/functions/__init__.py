"""Column expressions: text typing, calendar attributes, plan-id mapping."""
