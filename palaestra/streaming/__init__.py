"""Structured Streaming jobs over the turnstile feed and the payment feed."""
