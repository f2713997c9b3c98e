"""Judicial reorganisations: each process's documents or creditor list, and reports across those lists.

Creditor names and tax ids are personal data (PII). They appear in the lists and reports, never in logs or quarantine.
"""
