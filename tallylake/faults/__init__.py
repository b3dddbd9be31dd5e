"""Fault injection testing: generate change feeds from a table, inject delivery faults and verify the results."""
