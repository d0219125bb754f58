"""Data quality reports for exports: checks, quarantine, profiles and audits."""
