"""Query plans: layer loads, refreshes, reports, checks, feed audits and analytics."""
