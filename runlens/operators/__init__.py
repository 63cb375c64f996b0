"""DataFrame operators: HAR analysis, lookups, health analytics, audits."""
