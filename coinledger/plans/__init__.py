"""Plans that wire operators into ledger builds, stored tables, jobs and queries."""
