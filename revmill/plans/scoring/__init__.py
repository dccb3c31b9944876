"""Scoring of the current month's leads by response time and handling quality."""
