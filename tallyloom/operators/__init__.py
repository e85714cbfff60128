"""Reusable DataFrame operators: joins, filters, aggregates, profiles, series,
rankings and segmentation."""
