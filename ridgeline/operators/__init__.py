"""Reusable DataFrame operators: numbered top-k lists and skew-aware dimension joins."""
