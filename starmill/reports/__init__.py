"""Analytical reports on the sales fact table, across all order statuses. Revenue includes freight.

Unpartitioned windows are only applied to very small results: one row per calendar day, month or
payment type, or a top-ten list.
"""
