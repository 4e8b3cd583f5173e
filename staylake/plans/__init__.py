"""Booking jobs: each builds one layer table or report as a lazy DataFrame plan."""
