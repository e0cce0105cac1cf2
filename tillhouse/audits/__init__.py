"""Checks on the warehouse and on what waits in staging. They only report and change nothing.

Like reports, they take a session and a source. A clean warehouse gives no findings.
"""
