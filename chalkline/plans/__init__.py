"""Load plans: the jobs that write to the warehouse, with their quality gates, quarantine tables and audit trail."""
