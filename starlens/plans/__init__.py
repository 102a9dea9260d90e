"""The award model: loads, checks, profiles and analytical queries."""
