"""Composed plans: the contact list, its export, reports and checks."""
