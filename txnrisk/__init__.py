"""Batch and streaming fraud screening for card payments on Apache Spark."""

from txnrisk.rules import Rule, RuleSet

__all__ = ["Rule", "RuleSet"]
