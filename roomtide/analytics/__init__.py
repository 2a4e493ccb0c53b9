"""Audits, reports and time-series operations, implemented as DataFrame transformations."""
