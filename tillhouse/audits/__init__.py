"""Audits that recompute expected values from business rules and compare them with each current record."""
