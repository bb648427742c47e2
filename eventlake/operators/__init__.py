"""DataFrame operators: quality rules, dedup, refinement, summaries, loader logic, audits, backfill."""
