"""Lazy DataFrame operators: profiling, cleaning, reports, events, statistics."""
