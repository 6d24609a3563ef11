"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers."""
