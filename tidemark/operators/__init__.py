"""DataFrame operators: windows, ranking, running scans, sequence patterns,
joins, alerts, lateness audits and routing."""
