"""Fitted models and graph analyses of creators, channels and categories.

Data stays distributed; only a few aggregates or coefficients are collected to the driver.
"""
