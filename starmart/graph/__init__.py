"""Friend graph analytics.

Users are assigned numeric keys once, so every iteration shuffles 8-byte keys instead of string ids. Each
iteration is materialized in the shared checkpoint directory, and only a few aggregates are collected to the driver.
"""
