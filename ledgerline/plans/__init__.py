"""Composition of the operators into the warehouse layers and write jobs."""

from ledgerline.plans.layers import Layers

__all__ = ["Layers"]
