"""Structured Streaming jobs over file feeds: checkouts, callbacks, order events, inbox counts, request quota."""
