"""Demographic and contract indicators for a health-plan registry, computed with Spark."""

from vidalens.rules import AgeBands, ContractLabels, Rules

__all__ = ["AgeBands", "ContractLabels", "Rules"]
