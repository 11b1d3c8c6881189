"""Attendance business rules, implemented as DataFrame transformations."""
