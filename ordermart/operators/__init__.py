"""Reusable DataFrame operators: latest row per key, quality rules, source tests, ranks and change runs."""
