"""Explicit schemas for all inputs and outputs, which avoid the cost of schema inference."""
