"""Lazy DataFrame operators of the warehouse, layer by layer."""
