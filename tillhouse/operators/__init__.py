"""Reusable DataFrame operators for the loads, reports and audits.

All are designed to handle heavy key skew: groups are pre-aggregated before shuffling, window
partitions are bounded in size, and joins are structured so that adaptive query execution (AQE)
can split skewed partitions.
"""
