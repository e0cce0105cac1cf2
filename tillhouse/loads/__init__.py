"""Load jobs that write to the warehouse.

Each job is logged, commits atomically, and quarantines rejected rows with their rejection reasons
in a `rejected_<table>` table. Jobs can be retried after a failure without creating duplicates. The
run time is always passed in as `as_of`, so runs are reproducible.
"""
